WITH bars AS (
    SELECT stock_id, amount, date_trunc('month', trade_date)::DATE AS month_start,
        coalesce(market, 'unknown') AS market, coalesce(industry, 'unknown') AS industry
    FROM ${first_bars}
    LEFT JOIN (FROM securities WHERE stock_id IN ${registered_codes}) USING (stock_id)
),
grains AS (
    SELECT *, 'industry' AS grain FROM bars
    UNION ALL SELECT * REPLACE ('all' AS industry), 'market' FROM bars
    UNION ALL SELECT * REPLACE ('all' AS market, 'all' AS industry), 'month' FROM bars
)
SELECT month_start, grain, market, industry, count(DISTINCT stock_id) AS stocks,
    sum(amount) AS amount, sum(amount) / nullif(max(month_total), 0) AS amount_share
FROM grains
JOIN (SELECT month_start, sum(amount) AS month_total FROM bars GROUP BY month_start) USING (month_start)
GROUP BY month_start, grain, market, industry
