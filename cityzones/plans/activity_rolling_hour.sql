-- Trailing one-hour activity per square at every slot with data.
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
  SELECT square_id, time_interval, sum(activity) AS slot_activity FROM cal GROUP BY square_id, time_interval
)
SELECT square_id, time_interval, slot_activity,
       sum(slot_activity) OVER w AS rolling_hour_activity,
       CAST(count(*) OVER w AS INTEGER) AS slots_present
FROM s
WINDOW w AS (PARTITION BY square_id ORDER BY time_interval RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW)
