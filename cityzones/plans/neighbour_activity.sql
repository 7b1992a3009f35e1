-- Each square's day total beside the mean day total of the cells touching its cell.
WITH base AS (
  SELECT square_id, time_interval, country_code,
         timezone('Europe/Rome', timezone('UTC', epoch_ms(time_interval - ((time_interval % 1000) + 1000) % 1000))) AS datetime,
         coalesce(sms_in_activity, 0) + coalesce(sms_out_activity, 0) + coalesce(call_in_activity, 0)
           + coalesce(call_out_activity, 0) + coalesce(internet_traffic_activity, 0) AS activity
  FROM cell_activity
), cal AS (
  SELECT *, CAST(datetime AS DATE) AS date_activity, strftime(datetime, '%Y-%m') AS month,
         (hour(datetime) * 3600 + minute(datetime) * 60 + second(datetime)) BETWEEN 32400 AND 61200 AS is_work,
         coalesce(country_code = 39, false) AS is_domestic
  FROM base
), daily AS (
  SELECT square_id, date_activity, any_value(month) AS month, sum(activity) AS sum_activity,
         avg(CASE WHEN is_work THEN activity ELSE 0 END) AS work_time_activity,
         avg(CASE WHEN is_work THEN 0 ELSE activity END) AS not_work_time_activity,
         CAST(count_if(is_domestic) AS BIGINT) AS call_code_it,
         CAST(count_if(NOT is_domestic) AS BIGINT) AS call_code_not_it
  FROM cal GROUP BY square_id, date_activity
), monthly AS (
  SELECT square_id, month, avg(call_code_it) AS dm, avg(call_code_not_it) AS fm,
         avg(work_time_activity) AS w, avg(not_work_time_activity) AS o,
         (SELECT avg(abs(work_time_activity - not_work_time_activity)) FROM daily) AS t
  FROM daily GROUP BY square_id, month
), zones AS (
  SELECT square_id, month, round(abs(w - o), 9) AS activity,
         CASE WHEN round(abs(w - o), 9) <= round(t, 9) AND dm < fm THEN 'tourist'
              WHEN round(w, 9) > round(o, 9) OR round(abs(w - o), 9) <= round(t, 9) THEN 'business'
              ELSE 'residential' END AS zone
  FROM monthly
),
files AS (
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
),
days AS (SELECT square_id, date_activity, sum(activity) AS activity FROM cal GROUP BY ALL),
nb AS (
  SELECT a.cell_id, b.cell_id AS other_id FROM cells a JOIN cells b
    ON a.cell_id <> b.cell_id AND greatest(a.west, b.west) <= least(a.east, b.east)
   AND greatest(a.south, b.south) <= least(a.north, b.north)
),
nn AS (SELECT cell_id, count(*) AS n FROM nb GROUP BY cell_id),
ns AS (SELECT nb.cell_id, d.date_activity, sum(d.activity) AS s FROM nb JOIN days d ON d.square_id = nb.other_id GROUP BY ALL)
SELECT d.square_id, d.date_activity, d.activity, CAST(coalesce(nn.n, 0) AS INTEGER) AS neighbours,
       CASE WHEN nn.n > 0 THEN coalesce(ns.s, 0) / nn.n END AS neighbour_mean
FROM days d JOIN cells c ON c.cell_id = d.square_id
LEFT JOIN nn ON nn.cell_id = d.square_id
LEFT JOIN ns ON ns.cell_id = d.square_id AND ns.date_activity = d.date_activity
