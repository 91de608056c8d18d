-- The over-the-counter files that are JSON arrays of objects.
WITH valid AS MATERIALIZED (FROM feed_files WHERE market = 'OTC' AND json_valid(body)),
arrays AS (
    SELECT file_id, feed_date, json_extract(body, '$[*]') AS objects
    FROM valid
    WHERE json_type(body) = 'ARRAY'
)
SELECT *, list_unique(flatten(list_transform(objects, lambda o: json_keys(o)))) AS width
FROM arrays
WHERE len(list_filter(objects, lambda o: json_type(o) = 'OBJECT')) = len(objects)
