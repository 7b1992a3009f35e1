-- The ten busiest squares of each local day.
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
  SELECT date_activity, square_id, sum(activity) AS activity FROM cal GROUP BY date_activity, square_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY date_activity ORDER BY activity DESC, square_id) AS rank FROM a
)
SELECT date_activity, CAST(rank AS INTEGER) AS rank, square_id, activity FROM r WHERE rank <= 10
