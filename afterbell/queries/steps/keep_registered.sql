SELECT * FROM ${normalize_otc_quotes}
WHERE stock_id IN ${registered_codes}
QUALIFY quote_id = min(quote_id) OVER (PARTITION BY stock_id, trade_date)
