-- Slots more than three standard deviations above the square's weekday-hour mean.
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
  SELECT square_id, time_interval, any_value(dayofweek(datetime)) AS dow, any_value(hour(datetime)) AS hr,
         sum(activity) AS slot_activity
  FROM cal GROUP BY square_id, time_interval
), b AS (
  SELECT *, avg(slot_activity) OVER g AS baseline_mean, stddev_pop(slot_activity) OVER g AS baseline_std
  FROM s WINDOW g AS (PARTITION BY square_id, dow, hr)
)
SELECT square_id, time_interval, slot_activity, baseline_mean, baseline_std,
       (slot_activity - baseline_mean) / baseline_std AS z
FROM b WHERE baseline_std > 0 AND (slot_activity - baseline_mean) / baseline_std > 3
