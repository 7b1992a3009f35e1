-- Quality counts of the readings feed per sensor.
WITH d AS (SELECT sensor_id, time_instant, measurement, count(*) AS n FROM sensor_readings GROUP BY ALL),
i AS (
  SELECT sensor_id, time_instant, sum(n) AS rows, count(*) AS versions,
         sum(CASE WHEN measurement IS NULL THEN n ELSE 0 END) AS null_rows,
         sum(CASE WHEN measurement = -999 THEN n ELSE 0 END) AS missing_code_rows
  FROM d GROUP BY ALL
)
SELECT sensor_id, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(versions) AS BIGINT) AS repeated_rows,
       CAST(sum(null_rows) AS BIGINT) AS null_rows, CAST(sum(missing_code_rows) AS BIGINT) AS missing_code_rows,
       CAST(sum(CASE WHEN time_instant < TIMESTAMP '2000-01-01 00:00:00' THEN rows ELSE 0 END) AS BIGINT) AS reset_rows,
       CAST(count_if(versions >= 2) AS BIGINT) AS repeated_instants,
       sensor_id IN (SELECT sensor_id FROM sensor_legend) AS in_legend
FROM i GROUP BY sensor_id
