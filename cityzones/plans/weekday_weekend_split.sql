-- Weekday against weekend activity per square and month.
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
  SELECT square_id, month,
         sum(CASE WHEN dayofweek(date_activity) IN (0, 6) THEN 0 ELSE activity END) AS weekday_activity,
         sum(CASE WHEN dayofweek(date_activity) IN (0, 6) THEN activity ELSE 0 END) AS weekend_activity
  FROM cal GROUP BY square_id, month
)
SELECT *, CASE WHEN weekday_activity + weekend_activity <> 0
               THEN weekend_activity / (weekday_activity + weekend_activity) END AS weekend_share
FROM a
