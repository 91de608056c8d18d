WITH moments AS (
    SELECT table_name, log_time, count(*) AS errors,
        log_time - lag(log_time) OVER (PARTITION BY table_name ORDER BY log_time) AS pause
    FROM error_log
    GROUP BY table_name, log_time
)
SELECT table_name, min(log_time) AS first_error, max(log_time) AS last_error,
    sum(errors)::BIGINT AS errors
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTES)
        OVER (PARTITION BY table_name ORDER BY log_time) AS burst_no
    FROM moments
)
GROUP BY table_name, burst_no
