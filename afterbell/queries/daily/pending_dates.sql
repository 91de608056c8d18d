SELECT feed_date, count(*) FILTER (market = 'TWSE') AS listed_files,
    count(*) FILTER (market = 'OTC') AS otc_files,
    feed_date NOT IN (SELECT trade_date FROM run_log WHERE market = 'TWSE') AS to_run,
    (SELECT max(trade_date) FROM run_log WHERE market = 'TWSE') AS last_done
FROM feed_files
GROUP BY feed_date
