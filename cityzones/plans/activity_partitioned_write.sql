-- The activity feed with the local date of each row.
SELECT *, CAST(timezone('Europe/Rome', timezone('UTC', epoch_ms(time_interval - ((time_interval % 1000) + 1000) % 1000))) AS DATE) AS date_activity
FROM cell_activity
