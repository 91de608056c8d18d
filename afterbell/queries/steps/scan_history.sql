SELECT * FROM price_bars WHERE trade_date BETWEEN DATE '2023-10-20' AND DATE '2024-12-13'
