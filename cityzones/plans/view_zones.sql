-- The zone rule over the monthly profiles; values are compared after rounding
-- to 9 decimals.
SELECT
  square_id,
  month,
  round(abs(avg_work_time_activity - avg_not_work_time_activity), 9) AS activity,
  CASE
    WHEN round(abs(avg_work_time_activity - avg_not_work_time_activity), 9) <= round(avg_all, 9)
         AND avg_call_code_it < avg_call_code_not_it THEN 'tourist'
    WHEN round(avg_work_time_activity, 9) > round(avg_not_work_time_activity, 9)
         OR round(abs(avg_work_time_activity - avg_not_work_time_activity), 9) <= round(avg_all, 9) THEN 'business'
    ELSE 'residential'
  END AS zone
FROM avg_activities
