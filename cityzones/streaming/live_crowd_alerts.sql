-- Runs of hours in which a square has over three times its mean of the same hour on the seven days before.
WITH hours AS (
  SELECT square_id, time_interval - ((time_interval % 3600000) + 3600000) % 3600000 AS window_start,
         sum(coalesce(sms_in_activity, 0) + coalesce(sms_out_activity, 0) + coalesce(call_in_activity, 0)
             + coalesce(call_out_activity, 0) + coalesce(internet_traffic_activity, 0)) AS activity
  FROM activity_deliveries GROUP BY ALL
), closed AS (
  SELECT * FROM hours WHERE window_start + 3600000 <= (SELECT max(time_interval) FROM activity_deliveries) - 7200000
), busy AS (
  SELECT h.square_id, h.window_start, h.activity
  FROM closed h JOIN closed b ON b.square_id = h.square_id AND (h.window_start - b.window_start) % 86400000 = 0
   AND (h.window_start - b.window_start) / 86400000 BETWEEN 1 AND 7
  GROUP BY ALL HAVING count(*) >= 4 AND round(h.activity, 6) > round(3 * avg(b.activity), 6)
), runs AS (
  SELECT *, window_start - 3600000 * row_number() OVER (PARTITION BY square_id ORDER BY window_start) AS run FROM busy
)
SELECT square_id, min(window_start) AS opened_at,
       CASE WHEN max(window_start) < (SELECT max(window_start) FROM closed) THEN max(window_start) + 3600000 END AS closed_at,
       count(*) AS hours, max(activity) AS peak_activity
FROM runs GROUP BY square_id, run
