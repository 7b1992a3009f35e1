-- The literal six-comparison sensor/cell test.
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
), kc AS (
  SELECT k.cell_id,
    CAST(json_extract(k.f, '$.geometry.coordinates[0][0][0]') AS DOUBLE) AS a1, CAST(json_extract(k.f, '$.geometry.coordinates[0][0][1]') AS DOUBLE) AS b1,
    CAST(json_extract(k.f, '$.geometry.coordinates[0][1][0]') AS DOUBLE) AS a2, CAST(json_extract(k.f, '$.geometry.coordinates[0][1][1]') AS DOUBLE) AS b2,
    CAST(json_extract(k.f, '$.geometry.coordinates[0][2][0]') AS DOUBLE) AS a3, CAST(json_extract(k.f, '$.geometry.coordinates[0][2][1]') AS DOUBLE) AS b3,
    CAST(json_extract(k.f, '$.geometry.coordinates[0][3][0]') AS DOUBLE) AS a4, CAST(json_extract(k.f, '$.geometry.coordinates[0][3][1]') AS DOUBLE) AS b4
  FROM kept k
), pos AS (SELECT DISTINCT sensor_id, sensor_lat AS y, sensor_long AS x FROM sensor_legend)
SELECT p.sensor_id, p.y AS sensor_lat, p.x AS sensor_long, c.cell_id
FROM pos p, kc c
WHERE coalesce(a2 <= y AND y <= a1, false) OR coalesce(b1 <= x AND x <= b2, false)
   OR coalesce(y <= a2 AND b3 <= x, false) OR coalesce(x <= b2 AND x <= a3, false)
   OR coalesce(b3 <= y AND y <= a1 AND b4 <= x, false) OR coalesce(a4 <= x AND x <= a3 AND b1 <= x, false)
