WITH quotes AS (
    FROM ${converted_quotes}
    WHERE len(bad) = 0
    QUALIFY quote_id = max(quote_id) OVER (PARTITION BY market, stock_id, trade_date)
)
SELECT market, trade_date, count(*) AS compared,
    count(*) FILTER (abs(quotes.volume - bar.volume) <= 1e-9) AS matching,
    count(*) FILTER (abs(quotes.volume - bar.volume) > 1e-9 + 0.01 * abs(bar.volume)) AS far_off,
    sum(bar.volume) AS stored_volume, sum(quotes.volume) AS feed_volume
FROM quotes JOIN ${first_bars} AS bar USING (stock_id, trade_date)
GROUP BY market, trade_date
