-- Squares whose zone differs from the previous calendar month.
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
)
SELECT z.square_id, z.month, p.zone AS previous_zone, z.zone
FROM zones z JOIN zones p
  ON p.square_id = z.square_id
 AND strftime(CAST(strptime(p.month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH AS DATE), '%Y-%m') = z.month
WHERE p.zone <> z.zone
