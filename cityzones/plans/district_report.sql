-- Districts per month with their zone, size, activity, foreign share and the pollution measured inside.
WITH RECURSIVE base AS (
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
nodes AS (
  SELECT z.month, z.square_id AS node, z.zone, c.west, c.east, c.south, c.north
  FROM zones z JOIN cells c ON c.cell_id = z.square_id
), edges AS (
  SELECT a.month, a.node AS src, b.node AS dst
  FROM nodes a JOIN nodes b ON a.month = b.month AND a.zone = b.zone AND a.node <> b.node
  WHERE least(a.east, b.east) - greatest(a.west, b.west) >= 0
    AND least(a.north, b.north) - greatest(a.south, b.south) >= 0
    AND greatest(least(a.east, b.east) - greatest(a.west, b.west),
                 least(a.north, b.north) - greatest(a.south, b.south)) > 0
), reach(month, src, dst) AS (
  SELECT month, node, node FROM nodes
  UNION
  SELECT r.month, r.src, e.dst FROM reach r JOIN edges e ON e.month = r.month AND e.src = r.dst
), districts AS (
  SELECT r.month, r.src AS square_id, n.zone, min(r.dst) AS district_id
  FROM reach r JOIN nodes n ON n.month = r.month AND n.node = r.src GROUP BY r.month, r.src, n.zone
), positions AS (
  SELECT DISTINCT sensor_id, sensor_lat, sensor_long FROM sensor_legend
  WHERE sensor_lat IS NOT NULL AND sensor_long IS NOT NULL
), located AS (
  SELECT p.sensor_id, p.sensor_lat, p.sensor_long, c.cell_id
  FROM positions p JOIN cells c
    ON c.west <= p.sensor_long AND p.sensor_long < c.east AND c.south <= p.sensor_lat AND p.sensor_lat < c.north
), sizes AS (
  SELECT d.month, d.district_id, any_value(d.zone) AS zone, count(DISTINCT d.square_id) AS squares, sum(c.activity) AS activity,
         sum(CASE WHEN c.is_domestic THEN 0 ELSE c.activity END) AS foreign_activity
  FROM districts d JOIN cal c ON c.square_id = d.square_id AND c.month = d.month GROUP BY d.month, d.district_id
), inside AS (
  SELECT DISTINCT d.month, d.district_id, l.sensor_id, upper(trim(g.sensor_type)) AS sensor_type
  FROM districts d JOIN located l ON l.cell_id = d.square_id JOIN sensor_legend g ON g.sensor_id = l.sensor_id
), measured AS (
  SELECT i.month, i.district_id, i.sensor_type, count(DISTINCT i.sensor_id) AS sensors, count(*) AS readings, avg(v.measurement) AS mean_measurement
  FROM inside i JOIN (SELECT DISTINCT sensor_id, time_instant, measurement FROM sensor_readings WHERE measurement <> -999) v
    ON v.sensor_id = i.sensor_id AND strftime(v.time_instant, '%Y-%m') = i.month
  GROUP BY ALL
)
SELECT s.month, s.district_id, m.sensor_type, s.zone, CAST(s.squares AS BIGINT) AS squares, s.activity,
       CASE WHEN s.activity <> 0 THEN s.foreign_activity / s.activity END AS foreign_share,
       CAST(coalesce(m.sensors, 0) AS BIGINT) AS sensors, CAST(coalesce(m.readings, 0) AS BIGINT) AS readings, m.mean_measurement
FROM sizes s LEFT JOIN measured m ON m.month = s.month AND m.district_id = s.district_id
