SELECT feed_date FROM ${pending_dates} WHERE to_run
