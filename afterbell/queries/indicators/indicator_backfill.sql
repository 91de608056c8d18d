WITH bars AS ${first_bars}, targets AS (FROM bars)
SELECT * FROM ${indicator_rows}
