WITH lines AS ${csv_lines},
records AS (
    SELECT *, unclosed OR len(cells) > 10 AS malformed,
        if(malformed, [], list_transform(cells, lambda cell: nullif(
            if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), ''))) AS v
    FROM lines
    WHERE line_no > 0 AND file_id IN (SELECT file_id FROM lines WHERE line_no = 0 AND len(cells) = 10)
)
SELECT file_id, line_no AS record_no, feed_date, v[1] AS stock_id, v[2] AS stock_name,
    v[3] AS volume, v[4] AS amount, v[5] AS open_price, v[6] AS high_price, v[7] AS low_price,
    v[8] AS close_price, v[9] AS spread, v[10] AS trade_count, malformed
FROM records
