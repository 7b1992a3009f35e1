-- Valid readings, total and mean per sensor and month.
WITH d AS (SELECT DISTINCT sensor_id, time_instant, measurement FROM sensor_readings)
SELECT sensor_id, strftime(time_instant, '%Y-%m') AS month,
       CAST(count_if(measurement IS NOT NULL AND measurement <> -999) AS BIGINT) AS readings,
       sum(CASE WHEN measurement <> -999 THEN measurement END) AS total,
       sum(CASE WHEN measurement <> -999 THEN measurement END)
         / nullif(count_if(measurement IS NOT NULL AND measurement <> -999), 0) AS mean
FROM d GROUP BY ALL
