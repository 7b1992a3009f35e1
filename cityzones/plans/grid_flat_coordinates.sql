-- Every coordinate of every feature as comma-separated text.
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
), nums AS (
  SELECT file_name, feature_index, cell_id, r.i AS ri, v.j AS vi, n.k AS ni, CAST(n.x AS DOUBLE) AS x
  FROM feat_ids,
       unnest(json_extract(f, '$.geometry.coordinates[*]')) WITH ORDINALITY AS r(ring, i),
       unnest(json_extract(r.ring, '$[*]')) WITH ORDINALITY AS v(vertex, j),
       unnest(json_extract(v.vertex, '$[*]')) WITH ORDINALITY AS n(x, k)
)
SELECT f.file_name, f.feature_index, f.cell_id,
       (SELECT string_agg(CAST(x AS VARCHAR), ',' ORDER BY ri, vi, ni) FROM nums
        WHERE nums.file_name = f.file_name AND nums.feature_index = f.feature_index) AS coordinates
FROM feat_ids f
