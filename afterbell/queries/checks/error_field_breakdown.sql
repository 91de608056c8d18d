WITH judged AS (
    SELECT *, list_where(
        ['Volume', 'Amount', 'Opening_Price', 'Highest_Price', 'Lowest_Price', 'Closing_Price',
            'Spread', 'Transactions'],
        list_transform(cells, lambda cell: ${cell_number} IS NULL)) AS bad
    FROM ${logged_quotes}
)
SELECT date_trunc('month', log_time)::DATE AS month_start, field, count(*) AS errors,
    count(DISTINCT stock_id) FILTER (field != 'unparsed') AS stocks
FROM (
    SELECT *, unnest(CASE
        WHEN trade_date IS NULL THEN ['unparsed'] WHEN len(bad) = 0 THEN ['none'] ELSE bad END) AS field
    FROM judged
)
GROUP BY month_start, field
