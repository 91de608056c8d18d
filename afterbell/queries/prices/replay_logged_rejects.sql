WITH mended AS (
    SELECT *, list_transform(cells, lambda cell: CASE
        WHEN regexp_full_match(cell, '[+-]?\d{1,3}(,\d{3})+') THEN replace(cell, ',', '')
        ELSE cell END) AS mended_cells
    FROM ${logged_quotes}
    WHERE trade_date IS NOT NULL
),
parsed AS (SELECT *, list_transform(mended_cells, lambda cell: ${cell_number}) AS v FROM mended)
SELECT stock_id, trade_date, 'Daily' AS bar_period, v[1] AS volume, v[2] AS amount,
    v[3] AS open_price, v[4] AS high_price, v[5] AS low_price, v[6] AS close_price,
    NULL::VARCHAR AS direction, v[7] AS spread, v[8] AS trade_count,
    NULL::DOUBLE AS amplitude, NULL::DOUBLE AS extent
FROM parsed ANTI JOIN price_bars USING (stock_id, trade_date)
WHERE list_count(v) = 8
QUALIFY row_number() OVER (
    PARTITION BY stock_id, trade_date ORDER BY log_time DESC, message DESC) = 1
