-- Daily profiles per square and local day.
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
)
SELECT square_id, month, date_activity, sum_activity, work_time_activity, not_work_time_activity,
       call_code_it, call_code_not_it
FROM daily
