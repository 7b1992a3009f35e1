-- Trailing 24-hour mean of each sensor's hourly values.
WITH d AS (SELECT DISTINCT sensor_id, time_instant, measurement FROM sensor_readings),
hv AS (
  SELECT sensor_id, time_instant, avg(measurement) AS value FROM d
  WHERE measurement IS NOT NULL AND measurement <> -999 AND time_instant >= TIMESTAMP '2000-01-01 00:00:00'
  GROUP BY sensor_id, time_instant
)
SELECT sensor_id, time_instant, value, avg(value) OVER w AS rolling_mean_24h,
       CAST(count(value) OVER w AS INTEGER) AS hours_in_window
FROM hv
WINDOW w AS (PARTITION BY sensor_id ORDER BY time_instant
             RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)
