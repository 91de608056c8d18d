WITH records AS (FROM ${converted_records} WHERE feed_date IN ${dates_to_run}),
base_bars AS (
    SELECT * EXCLUDE (bar_id, loaded_at) FROM ${first_bars}
    UNION ALL
    SELECT * EXCLUDE (market, file_id)
    FROM ${filed_bars} ANTI JOIN price_bars USING (stock_id, trade_date)
),
overrides AS (FROM bar_corrections)
SELECT * FROM ${overridden_bars}
