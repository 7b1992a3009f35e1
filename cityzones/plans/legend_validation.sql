-- Per legend sensor: repeats, conflicts, coordinates, grid placement, readings and types.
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
), located AS (
  SELECT p.sensor_id, p.sensor_lat, p.sensor_long, c.cell_id
  FROM positions p JOIN cells c
    ON c.west <= p.sensor_long AND p.sensor_long < c.east AND c.south <= p.sensor_lat AND p.sensor_lat < c.north
), d AS (SELECT sensor_id, sensor_street_name, sensor_lat, sensor_long, sensor_type, uom, count(*) AS n
                    FROM sensor_legend GROUP BY ALL)
SELECT sensor_id, CAST(sum(n) AS BIGINT) AS legend_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       bool_or(sensor_lat IS NULL OR sensor_long IS NULL) AS null_coordinates,
       sensor_id IN (SELECT sensor_id FROM located) AS on_grid,
       sensor_id IN (SELECT sensor_id FROM sensor_readings) AS has_readings,
       CAST(count(DISTINCT upper(trim(sensor_type))) AS BIGINT) AS types
FROM d GROUP BY sensor_id
