SELECT stock_id FROM securities WHERE stock_id IS NOT NULL GROUP BY stock_id HAVING count(*) = 1
