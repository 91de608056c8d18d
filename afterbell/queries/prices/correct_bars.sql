WITH base_bars AS ${first_bars}, overrides AS (FROM bar_corrections)
SELECT * EXCLUDE (bar_id, loaded_at) FROM ${overridden_bars}
