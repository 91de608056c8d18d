WITH versions AS (
    SELECT *, false AS restated FROM ${indicator_backfill}
    UNION ALL
    SELECT *, true FROM ${refresh_corrected_indicators}
)
SELECT stock_id, trade_date, flag,
    max(level) FILTER (NOT restated) AS old_value,
    max(level) FILTER (restated) AS new_value
FROM versions UNPIVOT (level FOR flag IN (mtm_signal, kd_signal, macd_color, rsi_signal))
GROUP BY stock_id, trade_date, flag
HAVING old_value != new_value
