SELECT log_date, count(log_time) AS errors, count(log_time) > 0 AS alert
FROM (
    SELECT unnest(generate_series(min(log_time::DATE), max(log_time::DATE), INTERVAL 1 DAY))::DATE
        AS log_date
    FROM error_log
)
LEFT JOIN error_log ON log_time::DATE = log_date
GROUP BY log_date
