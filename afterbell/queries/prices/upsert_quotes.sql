WITH target AS (SELECT * EXCLUDE (bar_id, loaded_at) FROM ${first_bars}),
incoming AS (SELECT * EXCLUDE (received_at, deliveries) FROM ${stream_quote_upsert})
SELECT *, 'kept' AS action FROM target ANTI JOIN incoming USING (stock_id, trade_date)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN target USING (stock_id, trade_date)
UNION ALL
SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM target)
UNION ALL
SELECT *, 'updated'
FROM (FROM incoming EXCEPT FROM target) SEMI JOIN target USING (stock_id, trade_date)
