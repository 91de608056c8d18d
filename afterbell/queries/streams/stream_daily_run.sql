WITH stored AS ${daily_run}, final AS ${bars_after_run},
reported AS (
    SELECT day AS trade_date,
        (SELECT count(*) FROM final WHERE final.trade_date = day) AS reported_bars,
        (SELECT count(DISTINCT stock_id) FROM securities
            WHERE market = '上市' AND listed_on <= day
                AND stock_id NOT IN (SELECT stock_id FROM stored WHERE trade_date = day)
        ) AS reported_missing
    FROM (SELECT DISTINCT trade_date AS day FROM stored)
)
SELECT * FROM stored JOIN reported USING (trade_date)
