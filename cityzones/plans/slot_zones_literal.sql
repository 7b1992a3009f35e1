-- The literal slot chain: twelve-hour slot text, text working hours, row counts as
-- origin counts, and every slot against every daily threshold of its square.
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
), lit AS (
  SELECT square_id, date_activity, strftime(datetime, '%Y-%m-%d %I:%M:%S') AS slot_text,
         strftime(datetime, '%B') AS month_name,
         strftime(datetime, '%I:%M') BETWEEN '09:00' AND '17:00' AS lw, activity
  FROM cal
), slots AS (
  SELECT square_id, month_name AS month, date_activity, slot_text,
         round(avg(CASE WHEN lw THEN activity ELSE 0 END), 9) AS w,
         round(avg(CASE WHEN lw THEN 0 ELSE activity END), 9) AS o,
         count(*) AS cnt
  FROM lit GROUP BY square_id, month_name, date_activity, slot_text
), thr AS (
  SELECT square_id, date_activity, round(avg(abs(w - o)), 9) AS avg_all FROM slots GROUP BY square_id, date_activity
), d AS (
  SELECT DISTINCT s.square_id, s.month, s.w, s.o, t.avg_all, s.cnt
  FROM slots s JOIN thr t ON s.square_id = t.square_id
)
SELECT square_id, month, avg_all,
       CASE WHEN w > o OR round(abs(w - o), 9) <= avg_all THEN 'business' ELSE 'residential' END AS zone,
       CAST(count(*) AS BIGINT) AS count
FROM d GROUP BY ALL
