-- The names of the signals that hold in an indicator row beside its close_price.
list_where(
    ['kd', 'macd', 'mtm', 'rsi', 'trend'],
    [kd_signal = 1, macd_hist > 1e-9, mtm_signal = 1, rsi_signal = 1,
        price_ma60 > 0 AND close_price - price_ma60 > 1e-9])
