WITH master AS (
    FROM securities
    WHERE stock_id != ''
    QUALIFY row_number() OVER (PARTITION BY stock_id
        ORDER BY listed_on DESC NULLS LAST, market NULLS LAST, stock_name NULLS LAST) = 1
),
feed AS (
    SELECT *, min(feed_date) OVER (PARTITION BY stock_id) AS first_quoted
    FROM (
        SELECT *, '上市' AS market, 1 AS precedence FROM listed_quotes
        UNION ALL BY NAME
        SELECT *, '上櫃' AS market, 2 AS precedence FROM otc_quotes
    )
    WHERE stock_id != ''
    QUALIFY row_number() OVER (
        PARTITION BY stock_id ORDER BY received_at DESC, precedence, quote_id DESC) = 1
),
new_names AS (
    SELECT stock_id, feed.stock_name AS new_name
    FROM feed JOIN master USING (stock_id)
    WHERE feed.stock_name != '' AND feed.stock_name IS DISTINCT FROM master.stock_name
)
SELECT stock_id, coalesce(new_name, stock_name) AS stock_name, listed_on, market,
    if(new_name IS NULL, 'kept', 'renamed') AS action
FROM master LEFT JOIN new_names USING (stock_id)
UNION ALL
SELECT stock_id, stock_name, first_quoted, market, 'added' FROM feed ANTI JOIN master USING (stock_id)
