SELECT trade_date, count(*) AS bar_rows, count(DISTINCT stock_id) AS stocks,
    count(DISTINCT stock_id) FILTER (known IS NULL) AS unknown_stocks,
    count(*) FILTER (loaded_at::DATE > trade_date) AS late_rows, max(loaded_at) AS last_loaded_at
FROM price_bars LEFT JOIN (SELECT DISTINCT stock_id, true AS known FROM securities) USING (stock_id)
GROUP BY trade_date
