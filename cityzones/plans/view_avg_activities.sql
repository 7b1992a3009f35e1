-- Monthly profiles: plain means of the daily measures per square and month,
-- with the global threshold (mean daily work/off gap over all square-days).
SELECT
  square_id,
  month,
  avg(call_code_it) AS avg_call_code_it,
  avg(call_code_not_it) AS avg_call_code_not_it,
  avg(work_time_activity) AS avg_work_time_activity,
  avg(not_work_time_activity) AS avg_not_work_time_activity,
  (SELECT avg(abs(work_time_activity - not_work_time_activity)) FROM depend_activities) AS avg_all
FROM depend_activities
GROUP BY square_id, month
