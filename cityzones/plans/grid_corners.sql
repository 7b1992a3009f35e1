-- One row per feature of every parsed grid file with its first five vertices.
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
), corners AS (
  SELECT file_name, feature_index, cell_id,
    CAST(json_extract(f, '$.geometry.coordinates[0][0][1]') AS DOUBLE) AS lat1, CAST(json_extract(f, '$.geometry.coordinates[0][0][0]') AS DOUBLE) AS lon1,
    CAST(json_extract(f, '$.geometry.coordinates[0][1][1]') AS DOUBLE) AS lat2, CAST(json_extract(f, '$.geometry.coordinates[0][1][0]') AS DOUBLE) AS lon2,
    CAST(json_extract(f, '$.geometry.coordinates[0][2][1]') AS DOUBLE) AS lat3, CAST(json_extract(f, '$.geometry.coordinates[0][2][0]') AS DOUBLE) AS lon3,
    CAST(json_extract(f, '$.geometry.coordinates[0][3][1]') AS DOUBLE) AS lat4, CAST(json_extract(f, '$.geometry.coordinates[0][3][0]') AS DOUBLE) AS lon4,
    CAST(json_extract(f, '$.geometry.coordinates[0][4][1]') AS DOUBLE) AS lat5, CAST(json_extract(f, '$.geometry.coordinates[0][4][0]') AS DOUBLE) AS lon5
  FROM feat_ids
)
SELECT * FROM corners
