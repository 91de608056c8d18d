WITH raw_listed AS ${read_listed_files}, raw_otc AS ${read_otc_files}
SELECT 'TWSE' AS market, raw.file_id, raw.record_no, raw.feed_date,
    raw.malformed OR len(bad) > 0 AS rejected, * EXCLUDE (raw, bad)
FROM ${listed_conversion}
UNION ALL
SELECT 'OTC', raw.file_id, raw.record_no, raw.feed_date, len(bad) > 0, * EXCLUDE (raw, bad)
FROM ${otc_conversion}
