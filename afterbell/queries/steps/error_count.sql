SELECT DATE '2024-12-13' AS log_date, count(*) AS errors, count(*) > 0 AS alert
FROM error_log
WHERE log_time::DATE = DATE '2024-12-13'
