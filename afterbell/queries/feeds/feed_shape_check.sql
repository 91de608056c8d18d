WITH shapes AS (
    SELECT file_id, max(len(cells)) FILTER (line_no = 0) AS width, count(*) - 1 AS records
    FROM ${csv_lines}
    GROUP BY file_id
    UNION ALL
    SELECT file_id, width, len(objects) FROM ${json_arrays}
)
SELECT file_id, market, feed_date, width::INT AS width, records::BIGINT AS records,
    CASE WHEN records IS NULL THEN 'unreadable'
        WHEN records = 0 THEN 'empty'
        WHEN width != if(market = 'TWSE', 10, 16) THEN 'wrong_width'
        ELSE 'ok' END AS status
FROM feed_files LEFT JOIN shapes USING (file_id)
