-- The columns of both trip tables, each with its position in the other.
WITH columns AS (
    SELECT * FROM information_schema.columns WHERE table_name IN ('coord_trips', 'zone_trips')
)
SELECT
    own.table_name,
    own.ordinal_position::INT AS column_no,
    own.column_name,
    CASE own.data_type
        WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(own.data_type)
    END AS data_type,
    other.ordinal_position::INT AS other_column_no
FROM columns own
LEFT JOIN columns other ON other.table_name <> own.table_name AND lower(other.column_name) = lower(own.column_name)
