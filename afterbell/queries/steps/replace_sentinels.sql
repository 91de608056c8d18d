SELECT quote_id, feed_date, received_at,
    regexp_replace(COLUMNS(* EXCLUDE (quote_id, feed_date, received_at)), '^-{3,4}$', '0')
FROM otc_quotes
