-- Rows per year, measure, sign and power of two.
SELECT
    data_year,
    measure,
    CASE sign(value) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' WHEN 0 THEN 'zero' ELSE 'missing' END AS kind,
    exponent::INT AS bin_no,
    count(*) AS row_count
FROM (SELECT data_year, trip_distance, total_amount FROM $unified_trips)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (trip_distance, total_amount))
LEFT JOIN range(-1074, 1023) powers(exponent) ON value >= 2 ** exponent AND value < 2 ** (exponent + 1)
GROUP BY ALL
