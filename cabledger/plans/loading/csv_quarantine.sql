-- The damaged lines of the 2024 CSV files, each with the first reason that applies.
WITH checked AS (
    SELECT
        *,
        list_filter(range(1, 18), lambda i: texts[i] IS NOT NULL AND CASE
            WHEN i IN (1, 6, 8, 9) THEN bigints[i] IS NULL
            WHEN i IN (2, 3) THEN times[i] IS NULL
            WHEN i IN (4, 10) THEN ints[i] IS NULL
            WHEN i = 7 THEN false
            ELSE doubles[i] IS NULL
        END)[1] AS unreadable,
        CASE
            WHEN NOT header_ok THEN 'bad_header'
            WHEN len(texts) < 17 THEN 'too_few_fields'
            WHEN len(texts) > 17 THEN 'too_many_fields'
            WHEN unreadable IS NOT NULL THEN 'bad_value'
        END AS reason
    FROM $csv_fields
    WHERE layout = 'zone' AND is_data
)
SELECT
    file_name, line_no, reason,
    CASE WHEN reason = 'bad_value' THEN split(header, ',')[unreadable] END AS bad_column,
    raw_line
FROM checked
WHERE reason IS NOT NULL
