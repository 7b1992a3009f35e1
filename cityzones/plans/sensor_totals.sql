-- All-time totals per distinct sensor description.
SELECT l.sensor_id, l.sensor_lat, l.sensor_long, l.sensor_street_name, l.sensor_type, l.uom,
       sum(r.measurement) AS total_measurement
FROM sensor_readings r JOIN sensor_legend l ON r.sensor_id = l.sensor_id
GROUP BY ALL
