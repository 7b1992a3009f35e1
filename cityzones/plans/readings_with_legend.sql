-- Readings paired with every legend row of their sensor.
SELECT r.sensor_id, r.time_instant, r.measurement, l.sensor_street_name, l.sensor_lat, l.sensor_long,
       l.sensor_type, l.uom
FROM sensor_readings r JOIN sensor_legend l ON r.sensor_id = l.sensor_id
