-- Hours above the pollutant's hourly limit per sensor, type and month.
WITH d AS (SELECT DISTINCT sensor_id, time_instant, measurement FROM sensor_readings),
hv AS (
  SELECT sensor_id, time_instant, avg(measurement) AS value FROM d
  WHERE measurement IS NOT NULL AND measurement <> -999 AND time_instant >= TIMESTAMP '2000-01-01 00:00:00'
  GROUP BY sensor_id, time_instant
), limits(sensor_type, lim) AS (VALUES ('NO2', 200.0), ('SO2', 350.0), ('O3', 180.0)),
types AS (
  SELECT DISTINCT sensor_id, upper(trim(sensor_type)) AS sensor_type FROM sensor_legend
)
SELECT hv.sensor_id, t.sensor_type, strftime(hv.time_instant, '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS hours, CAST(count_if(hv.value > l.lim) AS BIGINT) AS exceedances,
       max(hv.value) AS max_value
FROM hv JOIN types t ON hv.sensor_id = t.sensor_id JOIN limits l ON l.sensor_type = t.sensor_type
GROUP BY ALL
