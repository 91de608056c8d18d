WITH dated_rows AS (FROM price_bars),
due AS (
    SELECT stock_id, day
    FROM (SELECT stock_id, max(trade_date) AS last_date FROM price_bars GROUP BY stock_id)
    JOIN ${trading_days} ON day <= last_date
)
SELECT due.stock_id, day AS trade_date, close_price, bar.trade_date AS source_date,
    bar.trade_date < day AS carried
FROM due
ASOF JOIN ${priced_bars} AS bar ON due.stock_id = bar.stock_id AND day >= bar.trade_date
