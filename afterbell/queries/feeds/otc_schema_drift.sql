WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY feed_date) AS files FROM ${json_arrays} WHERE len(objects) > 0
),
objects AS (SELECT feed_date, file_id, files, unnest(objects) AS o FROM used),
entries AS (
    SELECT feed_date, file_id, files, unnest(json_keys(o)) AS field,
        unnest(json_extract_string(o, '$.*')) AS value
    FROM objects
)
SELECT feed_date, field, count(DISTINCT file_id) AS files_with,
    max(files) - count(DISTINCT file_id) AS files_without, count(*) AS records,
    count(*) FILTER (value IS NULL OR value IN ('', '----', '---')) AS no_value
FROM entries
GROUP BY feed_date, field
