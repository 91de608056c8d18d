-- Each row of raw_listed, which the including statement defines, as a bar with its bad fields.
SELECT raw, coalesce(nullif(raw.stock_id, ''), '0') AS stock_id, raw.feed_date AS trade_date,
    'Daily' AS bar_period, v[1] AS volume, v[2] AS amount, v[3] AS open_price, v[4] AS high_price,
    v[5] AS low_price, v[6] AS close_price, NULL::VARCHAR AS direction, v[7] AS spread,
    v[8] AS trade_count, NULL::DOUBLE AS amplitude, NULL::DOUBLE AS extent,
    list_sort(list_filter(
        ['volume', 'amount', 'open_price', 'high_price', 'low_price', 'close_price', 'spread',
            'trade_count'],
        lambda name, i: v[i] IS NULL)) AS bad
FROM (
    SELECT raw, list_transform(
        list_transform(
            [volume, amount, open_price, high_price, low_price, close_price, spread, trade_count],
            lambda cell: coalesce(nullif(cell, ''), '0')),
        lambda cell: ${cell_number}) AS v
    FROM raw_listed AS raw
)
