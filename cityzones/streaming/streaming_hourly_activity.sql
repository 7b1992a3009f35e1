-- Hourly activity per square in one-hour windows aligned to whole UTC hours.
SELECT square_id, time_interval - ((time_interval % 3600000) + 3600000) % 3600000 AS window_start,
       timezone('Europe/Rome', timezone('UTC', epoch_ms(time_interval - ((time_interval % 3600000) + 3600000) % 3600000))) AS window_local,
       CAST(count(*) AS BIGINT) AS rows,
       sum(coalesce(sms_in_activity, 0) + coalesce(sms_out_activity, 0) + coalesce(call_in_activity, 0)
           + coalesce(call_out_activity, 0) + coalesce(internet_traffic_activity, 0)) AS activity
FROM cell_activity GROUP BY 1, 2, 3
