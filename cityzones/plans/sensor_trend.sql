-- Least-squares trend of daily mean pollution per sensor.
WITH d AS (SELECT DISTINCT sensor_id, time_instant, measurement FROM sensor_readings),
hv AS (
  SELECT sensor_id, time_instant, avg(measurement) AS value FROM d
  WHERE measurement IS NOT NULL AND measurement <> -999 AND time_instant >= TIMESTAMP '2000-01-01 00:00:00'
  GROUP BY sensor_id, time_instant
), daily AS (
  SELECT sensor_id, CAST(time_instant AS DATE) AS date, avg(value) AS y FROM hv GROUP BY ALL
)
SELECT sensor_id, CAST(count(*) AS BIGINT) AS days, avg(y) AS mean_level,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, CAST(date - DATE '1970-01-01' AS DOUBLE)) END AS slope_per_day
FROM daily GROUP BY sensor_id
