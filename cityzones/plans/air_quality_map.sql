-- Monthly level of each pollutant in every cell, from the stations within 10 km of its centre.
WITH files AS (
  SELECT file_name, body,
         CASE WHEN json_valid(body)
              THEN coalesce(json_extract_string(body, '$.type') = 'FeatureCollection'
                            AND json_type(body, '$.features') = 'ARRAY', false)
              ELSE false END AS parsed
  FROM grid_geojson
), feats AS (
  SELECT file_name, CAST(u.i - 1 AS INTEGER) AS feature_index, u.f
  FROM (SELECT file_name, CASE WHEN parsed THEN json_extract(body, '$.features[*]') END AS l FROM files) x,
       unnest(x.l) WITH ORDINALITY AS u(f, i)
), feat_ids AS (
  SELECT file_name, feature_index, f,
         CASE WHEN json_type(f, '$.properties.cellId') IS NOT NULL
              THEN CASE WHEN json_type(f, '$.properties.cellId') IN ('UBIGINT', 'BIGINT')
                        THEN CAST(json_extract(f, '$.properties.cellId') AS BIGINT) END
              WHEN json_type(f, '$.properties.cellID') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(f, '$.properties.cellID') AS BIGINT) END AS cell_id,
         coalesce(json_array_length(json_extract(f, '$.geometry.coordinates[0]')), 0) AS n_vertices
  FROM feats
), valid AS (
  SELECT file_name, feature_index, cell_id, f FROM feat_ids WHERE cell_id IS NOT NULL AND n_vertices >= 4
), kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY file_name, feature_index) AS rn FROM valid) WHERE rn = 1
), verts AS (
  SELECT k.cell_id, CAST(v.v->>'$[0]' AS DOUBLE) AS lon, CAST(v.v->>'$[1]' AS DOUBLE) AS lat
  FROM kept k, unnest(json_extract(k.f, '$.geometry.coordinates[0][*]')) AS v(v)
), cells AS (
  SELECT cell_id, min(lon) AS west, max(lon) AS east, min(lat) AS south, max(lat) AS north FROM verts GROUP BY cell_id
), positions AS (
  SELECT DISTINCT sensor_id, sensor_lat, sensor_long FROM sensor_legend
  WHERE sensor_lat IS NOT NULL AND sensor_long IS NOT NULL
), types AS (
  SELECT DISTINCT sensor_id, upper(trim(sensor_type)) AS sensor_type FROM sensor_legend
), levels AS (
  SELECT sensor_id, strftime(time_instant, '%Y-%m') AS month, avg(measurement) AS level
  FROM (SELECT DISTINCT sensor_id, time_instant, measurement FROM sensor_readings)
  WHERE measurement <> -999 AND time_instant >= TIMESTAMP '2000-01-01' GROUP BY ALL
), pairs AS (
  SELECT c.cell_id, p.sensor_id,
         sqrt(pow(111.2 * (p.sensor_lat - (c.south + c.north) / 2), 2)
              + pow(111.2 * cos(radians((c.south + c.north) / 2)) * (p.sensor_long - (c.west + c.east) / 2), 2)) AS km
  FROM cells c, positions p
), near AS (
  SELECT month, cell_id, sensor_type, km, level FROM pairs JOIN levels USING (sensor_id) JOIN types USING (sensor_id) WHERE km <= 10
)
SELECT month, cell_id, sensor_type, CAST(count(*) AS BIGINT) AS stations, min(km) AS nearest_km,
       coalesce(avg(level) FILTER (km = 0), sum(level / (km * km)) FILTER (km > 0) / sum(1 / (km * km)) FILTER (km > 0)) AS estimate
FROM near GROUP BY ALL
