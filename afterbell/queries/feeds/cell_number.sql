-- An expression: the text named cell as a finite number, or null.
CASE WHEN regexp_full_match(cell, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
    AND isfinite(try_cast(regexp_replace(cell, '[[:space:]]', '', 'g') AS DOUBLE))
    THEN try_cast(regexp_replace(cell, '[[:space:]]', '', 'g') AS DOUBLE) END
