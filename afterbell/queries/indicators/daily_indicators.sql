WITH bars AS ${first_bars}, targets AS (FROM bars WHERE trade_date = DATE '2024-12-13')
SELECT * FROM ${indicator_rows}
