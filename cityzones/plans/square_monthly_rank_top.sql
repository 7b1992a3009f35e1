-- Every square ranked within each month, with the running share of the month's activity.
WITH a AS (
  SELECT strftime(timezone('Europe/Rome', timezone('UTC', epoch_ms(time_interval))), '%Y-%m') AS month, square_id,
         sum(coalesce(sms_in_activity, 0) + coalesce(sms_out_activity, 0) + coalesce(call_in_activity, 0)
           + coalesce(call_out_activity, 0) + coalesce(internet_traffic_activity, 0)) AS activity
  FROM cell_activity GROUP BY ALL
), t AS (
  SELECT *, round(activity, 6) AS r, sum(activity) OVER (PARTITION BY month) AS total FROM a
)
SELECT month, square_id, activity, CAST(dense_rank() OVER (PARTITION BY month ORDER BY r DESC) AS INTEGER) AS dense_rank,
       CASE WHEN round(total, 6) <> 0 THEN activity / total END AS share,
       CASE WHEN round(total, 6) <> 0 THEN sum(activity) OVER (PARTITION BY month ORDER BY r DESC) / total END AS running_share
FROM t
