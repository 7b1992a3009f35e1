-- The busiest slot of each square and local day (earliest on ties).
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
), s AS (
  SELECT square_id, time_interval, any_value(date_activity) AS date_activity, any_value(datetime) AS lt,
         sum(activity) AS slot_activity
  FROM cal GROUP BY square_id, time_interval
), r AS (
  SELECT *, row_number() OVER (PARTITION BY square_id, date_activity ORDER BY slot_activity DESC, time_interval) AS rn,
         count(*) OVER (PARTITION BY square_id, date_activity) AS slots
  FROM s
)
SELECT square_id, date_activity, time_interval AS peak_time_interval, lt AS peak_local_time,
       slot_activity AS peak_activity, CAST(slots AS BIGINT) AS slots
FROM r WHERE rn = 1
