WITH raw_listed AS (FROM listed_quotes)
SELECT raw.quote_id, * EXCLUDE (raw, bad) FROM ${listed_conversion} WHERE len(bad) = 0
