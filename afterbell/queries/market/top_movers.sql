WITH bars AS (SELECT *, round(daily_return, 9) AS move FROM ${priced_bars}),
entries AS (
    SELECT trade_date, stock_id, 'gainers' AS board, move AS metric FROM bars WHERE move > 0
    UNION ALL SELECT trade_date, stock_id, 'losers', move FROM bars WHERE move < 0
    UNION ALL SELECT trade_date, stock_id, 'turnover', amount FROM bars
)
SELECT trade_date, board,
    (row_number() OVER (
        PARTITION BY trade_date, board ORDER BY if(board = 'losers', metric, -metric), stock_id
    ))::INT AS place,
    stock_id, metric
FROM entries
QUALIFY place <= 10
