-- The narrowest type that reads every field of each column of the 2015 CSV files.
WITH lines AS (SELECT * FROM $csv_fields WHERE layout = 'coord'),
names AS (
    SELECT generate_subscripts(texts, 1)::INT AS column_no, lower(unnest(texts)) AS column_name
    FROM (SELECT texts FROM lines WHERE line_no = 1 ORDER BY file_name LIMIT 1)
),
fields AS (
    SELECT
        generate_subscripts(texts, 1) AS column_no, unnest(texts) AS as_text, unnest(ints) AS as_int,
        unnest(bigints) AS as_bigint, unnest(doubles) AS as_double, unnest(times) AS as_time
    FROM lines
    WHERE is_data
)
SELECT
    names.column_no,
    column_name,
    CASE count(as_text)
        WHEN 0 THEN 'string'
        WHEN count(as_int) THEN 'int'
        WHEN count(as_bigint) THEN 'bigint'
        WHEN count(as_double) THEN 'double'
        WHEN count(as_time) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    (SELECT count(*) FROM lines WHERE is_data) AS row_count,
    count(as_text) AS filled_count
FROM names LEFT JOIN fields USING (column_no)
GROUP BY names.column_no, column_name
