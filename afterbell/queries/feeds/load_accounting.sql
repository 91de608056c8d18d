WITH judged AS (
    SELECT *, CASE
        WHEN len(bad) > 0 THEN 'rejected'
        WHEN market = 'OTC' AND stock_id NOT IN ${registered_codes} THEN 'unregistered'
        WHEN row_number() OVER (
            PARTITION BY market, stock_id, trade_date, len(bad) > 0 ORDER BY quote_id) > 1
            THEN 'repeated'
        ELSE 'loaded' END AS fate
    FROM ${converted_quotes}
)
SELECT market, feed_date, count(*) AS received,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'unregistered') AS unregistered,
    count(*) FILTER (fate = 'repeated') AS repeated,
    count(*) FILTER (fate = 'loaded') AS loaded,
    count(*) FILTER (fate = 'loaded' AND close_price = 0) AS zero_close
FROM judged
GROUP BY market, feed_date
