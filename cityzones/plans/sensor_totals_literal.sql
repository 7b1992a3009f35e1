-- All-time totals keyed by street and coordinates cut to eight characters.
SELECT l.sensor_id, substring(CAST(l.sensor_lat AS VARCHAR), 1, 8) AS sensor_lat,
       substring(CAST(l.sensor_long AS VARCHAR), 1, 8) AS sensor_long,
       substring(l.sensor_street_name, 1, 8) AS sensor_street_name, l.sensor_type,
       sum(r.measurement) AS total_measurement
FROM sensor_readings r JOIN sensor_legend l ON r.sensor_id = l.sensor_id
GROUP BY ALL
