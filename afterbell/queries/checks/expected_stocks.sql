SELECT 'bars' AS table_name, stock_id, listed_on FROM securities WHERE stock_id IS NOT NULL
UNION ALL
SELECT 'indicators', stock_id, listed_on FROM securities
WHERE stock_id IS NOT NULL AND market = '上市'
