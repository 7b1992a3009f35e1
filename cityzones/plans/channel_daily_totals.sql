-- Each channel's total per square and local day.
SELECT square_id,
       CAST(timezone('Europe/Rome', timezone('UTC', epoch_ms(time_interval))) AS DATE) AS date_activity,
       coalesce(sum(sms_in_activity), 0) AS sms_in, coalesce(sum(sms_out_activity), 0) AS sms_out,
       coalesce(sum(call_in_activity), 0) AS call_in, coalesce(sum(call_out_activity), 0) AS call_out,
       coalesce(sum(internet_traffic_activity), 0) AS internet, CAST(count(*) AS BIGINT) AS rows
FROM cell_activity GROUP BY ALL
