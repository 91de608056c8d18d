WITH means AS (
    SELECT stock_id, bar_no, ratio, span, if(bar_no >= span, list_avg(closes[-span:]), NULL) AS mean
    FROM (
        SELECT stock_id, bar_no, close_price / previous_close AS ratio,
            list(close_price) OVER (PARTITION BY stock_id ORDER BY bar_no ROWS 239 PRECEDING) AS closes,
            unnest([5, 10, 20, 60, 120, 240]) AS span
        FROM ${priced_bars}
    )
),
rules AS (
    SELECT stock_id, fast.span AS fast_bars, slow.span AS slow_bars, fast.ratio,
        coalesce(fast.mean - slow.mean > 1e-9, false) AS is_on,
        lag(is_on, 1, false) OVER (PARTITION BY stock_id, fast.span, slow.span ORDER BY bar_no) AS held
    FROM means AS fast JOIN means AS slow USING (stock_id, bar_no)
    WHERE fast.span < slow.span
)
SELECT stock_id, fast_bars, slow_bars, count(*) FILTER (is_on AND NOT held) AS entries,
    count(*) FILTER (held) AS held_bars, product(if(held, ratio, 1)) AS growth
FROM rules
GROUP BY stock_id, fast_bars, slow_bars
