WITH bar_cells AS (UNPIVOT ${first_bars} ON COLUMNS('volume|amount|_price|trade_count')),
cells AS (
    SELECT correction_id, name, bar_cells.value AS old_value, fix.value AS new_value,
        correction_id = max(correction_id) OVER (PARTITION BY stock_id, trade_date, name) AS is_last
    FROM (UNPIVOT bar_corrections ON COLUMNS('volume|amount|_price|trade_count')) AS fix
    LEFT JOIN bar_cells USING (stock_id, trade_date, name)
)
SELECT correction_id, stock_id, trade_date,
    CASE WHEN stock_id IS NULL OR trade_date IS NULL THEN 'no_key'
        WHEN count(name) = 0 THEN 'no_values'
        WHEN count(old_value) = 0 THEN 'no_bar'
        WHEN NOT bool_or(is_last) THEN 'superseded'
        WHEN NOT bool_or(is_last AND old_value != new_value) THEN 'no_change'
        ELSE 'applied' END AS outcome,
    coalesce(string_agg(name, ',' ORDER BY name) FILTER (is_last AND old_value != new_value), '')
        AS changed_fields
FROM bar_corrections LEFT JOIN cells USING (correction_id)
GROUP BY correction_id, stock_id, trade_date
