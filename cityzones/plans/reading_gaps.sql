-- Hours with and without a valid value per sensor and day.
WITH d AS (SELECT DISTINCT sensor_id, time_instant, measurement FROM sensor_readings
           WHERE time_instant >= TIMESTAMP '2000-01-01 00:00:00')
SELECT sensor_id, CAST(time_instant AS DATE) AS date,
       CAST(count(DISTINCT CASE WHEN measurement IS NOT NULL AND measurement <> -999 THEN hour(time_instant) END) AS INTEGER) AS hours_present,
       CAST(24 - count(DISTINCT CASE WHEN measurement IS NOT NULL AND measurement <> -999 THEN hour(time_instant) END) AS INTEGER) AS missing_hours
FROM d GROUP BY ALL
