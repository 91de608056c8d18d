-- An expression: [rsi6, rsi12] after the list named closes, each null while it warms up.
list_transform(
    list_transform([6, 12], lambda n: if(len(closes) <= n, NULL, list_transform(
        list_transform([1, -1], lambda side: list_transform(
            list_zip(closes[2:], closes, true), lambda pair: greatest(side * (pair[1] - pair[2]), 0))),
        lambda moves: list_reduce(
            [list_avg(moves[:n])] || moves[n + 1:], lambda mean, move: (mean * (n - 1) + move) / n)
    ))),
    lambda means: if(means[1] + means[2] = 0, 0, 100 * means[1] / (means[1] + means[2]))
)
