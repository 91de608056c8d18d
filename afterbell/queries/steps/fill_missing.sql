SELECT quote_id, feed_date, received_at,
    coalesce(nullif(COLUMNS(* EXCLUDE (quote_id, feed_date, received_at)), ''), '0')
FROM listed_quotes
