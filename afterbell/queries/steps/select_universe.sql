SELECT stock_id, min(listed_on) AS listed_on
FROM securities
WHERE market = '上市' AND stock_id IS NOT NULL
GROUP BY stock_id
