WITH raw_otc AS (FROM otc_quotes)
SELECT raw.quote_id, * EXCLUDE (raw, bad) FROM ${otc_conversion} WHERE len(bad) = 0
