WITH bars AS ${bars_after_run}, targets AS (FROM bars WHERE trade_date IN ${dates_to_run})
SELECT * FROM ${indicator_rows}
