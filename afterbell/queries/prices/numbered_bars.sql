SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY trade_date) AS bar_no
FROM ${first_bars}
