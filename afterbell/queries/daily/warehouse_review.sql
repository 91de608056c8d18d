WITH final AS ${bars_after_run}, records AS ${converted_records},
screened AS (
    SELECT stock_id, trade_date, amount, ${bullish_signals} AS bullish
    FROM ${daily_run} JOIN final USING (stock_id, trade_date)
),
screen AS (
    SELECT stock_id, trade_date, len(bullish)::INT AS score,
        coalesce(array_to_string(bullish, ','), '') AS signals,
        row_number() OVER (
            PARTITION BY trade_date ORDER BY len(bullish) DESC, amount DESC, stock_id) AS place
    FROM screened
),
coverage AS (
    SELECT day AS trade_date, code AS stock_id,
        (SELECT count(*) FROM final
            WHERE final.stock_id = code AND final.trade_date BETWEEN day - 420 AND day) AS history_rows,
        (SELECT count(*) FROM records WHERE feed_date = day AND rejected) AS errors
    FROM ${dates_to_run} AS pending(day), ${listed_codes} AS listed(code)
)
SELECT trade_date, stock_id, history_rows,
    CASE WHEN history_rows = 0 THEN 'no_history' WHEN score IS NULL THEN 'no_bar' ELSE 'ok' END
        AS status,
    score, signals, place, errors, errors > 0 AS alert
FROM coverage LEFT JOIN screen USING (stock_id, trade_date)
