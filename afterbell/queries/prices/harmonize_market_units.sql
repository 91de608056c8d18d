SELECT stock_id, trade_date,
    if(spread IS NULL, 'OTC', 'TWSE') AS market,
    if(spread IS NULL, volume * 1000, volume) AS traded_shares,
    if(spread IS NULL, ${cell_number}, spread) AS price_change,
    amount / nullif(traded_shares, 0) AS average_price
FROM (SELECT *, direction AS cell FROM ${first_bars})
