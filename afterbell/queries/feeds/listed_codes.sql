SELECT DISTINCT stock_id FROM securities WHERE market = '上市' AND stock_id IS NOT NULL
