-- Top three foreign countries by activity per square and month.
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
  SELECT square_id, month, country_code, sum(activity) AS activity
  FROM cal WHERE country_code IS NOT NULL AND country_code NOT IN (0, 39)
  GROUP BY square_id, month, country_code
), r AS (
  SELECT *, row_number() OVER (PARTITION BY square_id, month ORDER BY activity DESC, country_code) AS rank FROM a
)
SELECT square_id, month, CAST(rank AS INTEGER) AS rank, country_code, activity FROM r WHERE rank <= 3
