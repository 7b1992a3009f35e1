-- The last delivered counters per square, slot and country; resends do not count.
WITH counting AS (
  SELECT * FROM activity_deliveries
  QUALIFY arrived_at = min(arrived_at) OVER (PARTITION BY delivery_id)
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY square_id, time_interval, country_code
    ORDER BY arrived_at DESC, delivery_id DESC, line_no DESC, sms_in_activity DESC NULLS LAST, sms_out_activity DESC NULLS LAST,
             call_in_activity DESC NULLS LAST, call_out_activity DESC NULLS LAST, internet_traffic_activity DESC NULLS LAST
  ) AS place
  FROM counting
), versions AS (
  SELECT square_id, time_interval, country_code, count(*) AS versions
  FROM (SELECT DISTINCT square_id, time_interval, country_code, sms_in_activity, sms_out_activity, call_in_activity,
               call_out_activity, internet_traffic_activity FROM counting)
  GROUP BY ALL
)
SELECT r.square_id, r.time_interval, r.country_code, sms_in_activity, sms_out_activity, call_in_activity, call_out_activity,
       internet_traffic_activity, delivery_id, arrived_at, versions
FROM ranked r JOIN versions v
  ON r.square_id = v.square_id AND r.time_interval = v.time_interval AND r.country_code IS NOT DISTINCT FROM v.country_code
WHERE place = 1
