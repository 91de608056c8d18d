SELECT stock_id, count(*) AS quotes, min(feed_date) AS first_feed_date,
    max(feed_date) AS last_feed_date, max(known) AS master_rows,
    CASE max(known) WHEN 0 THEN 'absent' WHEN 1 THEN 'registered' ELSE 'ambiguous' END AS status
FROM (
    SELECT *, (SELECT count(*) FROM securities WHERE stock_id = quote.stock_id) AS known
    FROM otc_quotes AS quote
    WHERE stock_id IS NOT NULL
)
GROUP BY stock_id
