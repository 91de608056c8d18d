SELECT * FROM ${first_bars} WHERE trade_date = DATE '2024-12-13'
