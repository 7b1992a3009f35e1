-- Dense rank of squares by activity within each month.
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
  SELECT month, square_id, sum(activity) AS activity, CAST(count(*) AS BIGINT) AS rows
  FROM cal GROUP BY month, square_id
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY activity DESC) AS INTEGER) AS dense_rank FROM a
