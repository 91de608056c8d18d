-- Each row of raw_otc, which the including statement defines, as a bar with its bad fields.
WITH filled AS (
    SELECT raw, list_transform(
        [traded_shares, amount, open_price, high_price, low_price, close_price, trade_count,
            stock_id, price_change],
        lambda cell: if(cell IS NULL OR cell IN ('----', '---'), '0', cell)) AS cells
    FROM raw_otc AS raw
),
judged AS (
    SELECT *,
        coalesce(raw.close_price, '---') IN ('----', '---') OR list_bool_or(list_transform(
            [cells[1], cells[2], cells[7]], lambda cell: regexp_full_match(cell, '0[[:space:]]*')
        )) AS untraded,
        if(regexp_full_match(raw.roc_date, '\d{7}'),
            try_strptime((try_cast(raw.roc_date AS BIGINT) + 19110000)::VARCHAR, '%Y%m%d')::DATE,
            NULL) AS day
    FROM filled
),
parsed AS (
    SELECT *, list_transform(cells[:7], lambda cell, i: if(untraded AND i < 7, 0, ${cell_number})) AS v
    FROM judged
)
SELECT raw, cells[8] AS stock_id, day AS trade_date, 'Daily' AS bar_period, v[1] / 1000 AS volume,
    v[2] AS amount, v[3] AS open_price, v[4] AS high_price, v[5] AS low_price, v[6] AS close_price,
    if(untraded, NULL, cells[9]) AS direction, NULL::DOUBLE AS spread, v[7] AS trade_count,
    NULL::DOUBLE AS amplitude, NULL::DOUBLE AS extent,
    list_sort(if(day IS NULL, ['roc_date'], []) || list_filter(
        ['traded_shares', 'amount', 'open_price', 'high_price', 'low_price', 'close_price',
            'trade_count'],
        lambda name, i: v[i] IS NULL)) AS bad
FROM parsed
