SELECT * REPLACE (
    if(untraded, '0', close_price) AS close_price, if(untraded, '0', open_price) AS open_price,
    if(untraded, '0', high_price) AS high_price, if(untraded, '0', low_price) AS low_price,
    if(untraded, '0', traded_shares) AS traded_shares, if(untraded, '0', amount) AS amount
)
FROM (
    SELECT *, coalesce(close_price, '---') IN ('----', '---') OR list_bool_or(list_transform(
        [trade_count, traded_shares, amount],
        lambda cell: regexp_full_match(coalesce(cell, '0'), '-{3,4}|0[[:space:]]*')
    )) AS untraded
    FROM otc_quotes
)
