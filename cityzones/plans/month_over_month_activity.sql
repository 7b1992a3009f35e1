-- Each month's activity per square beside the previous calendar month's.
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
), a AS (
  SELECT square_id, month, sum(activity) AS activity FROM cal GROUP BY square_id, month
)
SELECT a.square_id, a.month, a.activity, p.activity AS prev_activity,
       CASE WHEN p.activity <> 0 THEN a.activity / p.activity - 1 END AS change_ratio
FROM a LEFT JOIN a p
  ON p.square_id = a.square_id
 AND strftime(CAST(strptime(p.month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH AS DATE), '%Y-%m') = a.month
