WITH starting AS ${first_bars}, final AS ${bars_after_run},
changes AS (
    SELECT stock_id AS code, trade_date AS day
    FROM final
    ANTI JOIN starting USING (stock_id, trade_date, high_price, low_price, close_price, volume)
),
marked AS (
    SELECT 'bars' AS table_name, trade_date, true AS is_stored,
        corrected AND bar_id IS NOT NULL AS is_revised
    FROM final LEFT JOIN starting USING (stock_id, trade_date)
    UNION ALL
    SELECT 'indicators', trade_date, bar_id IS NOT NULL,
        EXISTS (
            FROM changes
            WHERE code = final.stock_id AND day BETWEEN final.trade_date - 420 AND final.trade_date
        )
    FROM final LEFT JOIN starting USING (stock_id, trade_date)
    WHERE stock_id IN ${listed_codes} AND trade_date NOT IN ${dates_to_run}
)
SELECT table_name, trade_date,
    count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (is_revised) AS revised_rows,
    4 * revised_rows >= stored_rows AS compaction_due
FROM marked
GROUP BY table_name, trade_date
HAVING stored_rows > 0 AND revised_rows > 0
