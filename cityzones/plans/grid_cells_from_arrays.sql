-- One row per feature position of each parsed file: id and polygon paired by position.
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
)
SELECT file_name, feature_index, cell_id,
       CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[][][]) AS coordinates
FROM feat_ids
