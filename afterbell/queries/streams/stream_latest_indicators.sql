WITH bars AS ${first_bars},
targets AS (SELECT stock_id, max(trade_date) AS trade_date FROM bars GROUP BY stock_id)
SELECT * FROM ${indicator_rows}
