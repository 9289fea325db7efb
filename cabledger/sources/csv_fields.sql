-- Every line of the archived CSV files, with its fields as text and read as each type.
SELECT
    *,
    trim(raw_line, ' ') = '' AS is_blank,
    line_no <> 1 AND NOT is_blank AS is_data,
    bool_or(line_no = 1 AND lower(raw_line) = header) OVER (PARTITION BY layout, file_name) AS header_ok,
    list_transform(
        regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS texts,
    list_transform(texts, lambda f: CASE WHEN regexp_full_match(f, '-?[0-9]+') THEN try_cast(f AS BIGINT) END)
        AS bigints,
    list_transform(bigints, lambda n: try_cast(n AS INT)) AS ints,
    list_transform(texts, lambda f: CASE WHEN regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?') THEN f::DOUBLE END)
        AS doubles,
    list_transform(texts, lambda f: CASE
        WHEN regexp_full_match(f, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') THEN try_cast(f AS TIMESTAMP)
    END) AS times
FROM (
    SELECT
        'zone' AS layout,
        'vendorid,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,ratecodeid,'
            || 'store_and_fwd_flag,pulocationid,dolocationid,payment_type,fare_amount,extra,mta_tax,'
            || 'tip_amount,tolls_amount,improvement_surcharge,total_amount' AS header,
        *
    FROM zone_csv_lines
    UNION ALL BY NAME
    SELECT
        'coord' AS layout,
        'vendorid,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,pickup_longitude,'
            || 'pickup_latitude,ratecodeid,store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,'
            || 'fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount' AS header,
        *
    FROM coord_csv_lines
    UNION ALL BY NAME
    SELECT 'lookup' AS layout, * FROM lookup_csv_lines
)
