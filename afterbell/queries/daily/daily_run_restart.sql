WITH bars AS ${bars_after_run}, records AS ${converted_records}
SELECT day AS trade_date,
    (SELECT count(*) FROM bars WHERE bars.trade_date = day) AS bar_rows,
    (SELECT coalesce(sum(bars.amount), 0) FROM bars WHERE bars.trade_date = day) AS amount,
    (SELECT count(*) FROM bars WHERE bars.trade_date = day AND stock_id IN ${listed_codes})
        AS indicator_rows,
    (SELECT count(*) FROM records WHERE feed_date = day AND rejected) AS error_rows,
    1::BIGINT AS run_entries
FROM ${dates_to_run} AS pending(day)
