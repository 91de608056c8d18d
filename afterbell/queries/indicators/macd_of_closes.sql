-- An expression: [fast, slow, signal] after the list named closes, or null before its 34th value.
-- Until then the third entry sums the MACD line, whose mean seeds the signal line.
if(len(closes) < 34, NULL, list_reduce(
    [[list_avg(closes[15:26]), list_avg(closes[:26]), list_avg(closes[15:26]) - list_avg(closes[:26])]]
        || list_transform(closes[27:], lambda close, i: [close, 26 + i]),
    lambda e, bar: [
        e[1] + (bar[1] - e[1]) * 2 / 13,
        e[2] + (bar[1] - e[2]) * 2 / 27,
        (
            e[3] * if(bar[2] > 34, 4, 1)
            + (e[1] + (bar[1] - e[1]) * 2 / 13) - (e[2] + (bar[1] - e[2]) * 2 / 27)
        ) / CASE WHEN bar[2] < 34 THEN 1 WHEN bar[2] = 34 THEN 9 ELSE 5 END
    ]
))
