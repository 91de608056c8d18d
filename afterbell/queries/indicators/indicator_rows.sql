-- The indicator table's rows. The including statement defines bars, and targets(stock_id,
-- trade_date) among them. Each target of a listed stock is computed from its own 420 days.
WITH slices AS (
    SELECT target.stock_id, target.trade_date, count(*) AS depth,
        list(bar.close_price ORDER BY bar.trade_date) AS closes,
        list(bar.close_price ORDER BY bar.trade_date DESC) AS recent,
        list(bar.high_price ORDER BY bar.trade_date DESC)[:13] AS highs,
        list(bar.low_price ORDER BY bar.trade_date DESC)[:13] AS lows,
        list(bar.volume ORDER BY bar.trade_date DESC) AS volumes
    FROM targets AS target
    JOIN bars AS bar ON bar.stock_id = target.stock_id
        AND bar.trade_date BETWEEN target.trade_date - 420 AND target.trade_date
    WHERE target.stock_id IN ${listed_codes}
    GROUP BY target.stock_id, target.trade_date
),
measures AS (
    SELECT stock_id, trade_date, ${macd_of_closes} AS e, ${rsi_of_closes} AS rsis,
        list_transform([5, 10, 20, 60, 120, 240],
            lambda n: if(depth >= n, list_avg(recent[:n]), 0)) AS price_mas,
        list_transform([5, 10, 20, 60], lambda n: if(depth >= n, list_avg(volumes[:n]), 0)) AS vol_mas,
        list_transform(
            list_transform([20, 60, 240], lambda n: list_avg(recent[:n])),
            lambda m: if(m = 0, 0, round_even((recent[1] - m) / m * 100 * 100, 0) / 100)) AS biases,
        recent[1] - recent[11] AS move,
        if(depth >= 20, list_avg(recent[:10]) - list_avg(recent[11:20]), NULL) AS mean_move,
        if(depth < 13, NULL, list_transform([1, 2, 3, 4, 5], lambda i: coalesce(
            100 * (recent[i] - list_min(lows[i:i + 8]))
                / nullif(list_max(highs[i:i + 8]) - list_min(lows[i:i + 8]), 0), 0))) AS ks,
        if(depth >= 20, list_stddev_pop(recent[:20]), 0) AS deviation
    FROM slices
)
SELECT stock_id, trade_date,
    price_mas[1] AS price_ma5, price_mas[2] AS price_ma10, price_mas[3] AS price_ma20,
    price_mas[4] AS price_ma60, price_mas[5] AS price_ma120, price_mas[6] AS price_ma240,
    biases[1] AS bias20, biases[2] AS bias60, biases[3] AS bias240,
    coalesce(move, 0) AS mtm, coalesce(mean_move, 0) AS mtm_ma,
    if(move - mean_move > 1e-9, 1, 0) AS mtm_signal,
    vol_mas[1] AS vol_ma5, vol_mas[2] AS vol_ma10, vol_mas[3] AS vol_ma20, vol_mas[4] AS vol_ma60,
    coalesce(list_avg(ks[1:3]), 0) AS slow_k,
    coalesce((list_avg(ks[1:3]) + list_avg(ks[2:4]) + list_avg(ks[3:5])) / 3, 0) AS slow_d,
    if(slow_k - slow_d > 1e-9, 1, 0) AS kd_signal,
    coalesce(e[1] - e[2], 0) AS macd, coalesce(e[3], 0) AS macd_signal,
    macd - macd_signal AS macd_hist, if(macd_hist < -1e-9, 0, 1) AS macd_color,
    coalesce(rsis[1], 0) AS rsi6, coalesce(rsis[2], 0) AS rsi12,
    if(rsis[1] - rsis[2] > 1e-9, 1, 0) AS rsi_signal,
    price_ma20 + 2 * deviation AS bb_upper, price_ma20 AS bb_middle,
    price_ma20 - 2 * deviation AS bb_lower,
    0 AS fi_balance, 0 AS fi_hold, 0 AS it_balance, 0 AS it_hold, 0 AS dealer_balance,
    0 AS dealer_hold
FROM measures
