-- Squares with at least one percent of all activity rows.
SELECT square_id, count(*) / (SELECT count(*) FROM cell_activity) AS share
FROM cell_activity GROUP BY square_id
HAVING count(*) / (SELECT count(*) FROM cell_activity) >= 0.01
