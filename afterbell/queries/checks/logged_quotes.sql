-- The price table's errors; those that show a listed quote have its code, date and eight cells.
SELECT log_time, message, head.code AS stock_id,
    if(head.day >= '0001', try_cast(head.day AS DATE), NULL) AS trade_date,
    [tail.a, tail.b, tail.c, tail.d, tail.e, tail.f, tail.g, tail.h] AS cells
FROM (
    SELECT *,
        regexp_extract(message,
            '(?s)^Stock_ID:(.*?), the_dt:(\d{4}-\d\d-\d\d), (Volume:.*,Amount:.*,Opening_Price:.*'
            || ',Highest_Price:.*,Lowest_Price:.*,Closing_Price:.*,Spread:.*,Transactions:.*)$',
            ['code', 'day', 'rest']) AS head,
        regexp_extract(head['rest'],
            '(?s)^Volume:(.*?),Amount:(.*?),Opening_Price:(.*?),Highest_Price:(.*?)'
            || ',Lowest_Price:(.*?),Closing_Price:(.*?),Spread:(.*?),Transactions:(.*)$',
            ['a', 'b', 'c', 'd', 'e', 'f', 'g', 'h']) AS tail
    FROM error_log
    WHERE table_name = 'bars'
)
