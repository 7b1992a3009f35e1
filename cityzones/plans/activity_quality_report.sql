-- Daily quality counts of the activity feed.
WITH d AS (
  SELECT square_id, time_interval, country_code, sms_in_activity, sms_out_activity, call_in_activity,
         call_out_activity, internet_traffic_activity, count(*) AS n
  FROM cell_activity GROUP BY ALL
), k AS (
  SELECT CAST(timezone('Europe/Rome', timezone('UTC', epoch_ms(time_interval))) AS DATE) AS date_activity,
         square_id, time_interval, country_code,
         sum(n) AS rows, count(*) AS versions,
         sum(CASE WHEN sms_in_activity IS NULL AND sms_out_activity IS NULL AND call_in_activity IS NULL
                   AND call_out_activity IS NULL AND internet_traffic_activity IS NULL THEN n ELSE 0 END) AS all_null_rows,
         sum(CASE WHEN sms_in_activity < 0 OR sms_out_activity < 0 OR call_in_activity < 0
                   OR call_out_activity < 0 OR internet_traffic_activity < 0 THEN n ELSE 0 END) AS negative_rows
  FROM d GROUP BY ALL
)
SELECT date_activity, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(versions) AS BIGINT) AS repeated_rows,
       CAST(sum(all_null_rows) AS BIGINT) AS all_null_rows, CAST(sum(negative_rows) AS BIGINT) AS negative_rows,
       CAST(sum(CASE WHEN country_code IS NULL THEN rows ELSE 0 END) AS BIGINT) AS null_country_rows,
       CAST(sum(CASE WHEN country_code = 0 THEN rows ELSE 0 END) AS BIGINT) AS unknown_country_rows,
       CAST(count_if(versions >= 2) AS BIGINT) AS conflicting_keys
FROM k GROUP BY date_activity
