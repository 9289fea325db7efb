-- Why each column of the CSV files loads as null, the column with most nulls first.
WITH layout_columns AS (
    SELECT
        if(table_name = 'zone_trips', 2024, 2015) AS data_year,
        replace(table_name, '_trips', '') AS layout,
        column_no, column_name, data_type
    FROM $schema_profile
), counted AS (
    SELECT
        data_year, column_no, column_name,
        count(raw_line) AS row_count,
        count(*) FILTER (len(texts) < column_no) AS missing_count,
        count(*) FILTER (len(texts) >= column_no AND texts[column_no] IS NULL) AS empty_count,
        count(*) FILTER (texts[column_no] IS NOT NULL AND CASE data_type
            WHEN 'bigint' THEN bigints[column_no] IS NULL
            WHEN 'int' THEN ints[column_no] IS NULL
            WHEN 'double' THEN doubles[column_no] IS NULL
            WHEN 'timestamp_ntz' THEN times[column_no] IS NULL
        END) AS unreadable_count,
        missing_count + empty_count + unreadable_count AS null_count
    FROM layout_columns
    LEFT JOIN (SELECT * FROM $csv_fields WHERE header_ok AND is_data) USING (layout)
    GROUP BY data_year, column_no, column_name
)
SELECT
    data_year,
    row_number() OVER (PARTITION BY data_year ORDER BY null_count DESC, column_no)::INT AS place,
    column_name, row_count, missing_count, empty_count, unreadable_count,
    100 * null_count / nullif(row_count, 0) AS null_pct
FROM counted
