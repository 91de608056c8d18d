-- The non-empty lines of the listed files, the header being line 0, each split into cells.
WITH files AS (
    SELECT file_id, feed_date, list_filter(
        regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'),
        lambda line: line != '') AS lines
    FROM feed_files
    WHERE market = 'TWSE'
)
SELECT file_id, feed_date, line_no::INT AS line_no,
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS cells,
    NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') AS unclosed
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no FROM files)
