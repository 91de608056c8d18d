SELECT trade_date, count(*) AS stocks, avg(daily_return) AS mean_return,
    100 * product(1 + avg(daily_return)) OVER (ORDER BY trade_date) AS index_level
FROM ${priced_bars}
WHERE abs(daily_return) <= 0.25 AND stock_id IN ${listed_codes}
GROUP BY trade_date
