-- Every data line of the lookup CSV, typed and with its status.
SELECT
    line_no,
    CASE WHEN regexp_full_match(texts[1], ' *-?[0-9]+ *') THEN try_cast(trim(texts[1]) AS BIGINT) END AS locationid,
    texts[2] AS borough,
    texts[3] AS zone,
    texts[4] AS service_zone,
    CASE
        WHEN locationid IS NULL THEN 'bad_id'
        WHEN row_number() OVER (PARTITION BY locationid ORDER BY line_no) > 1 THEN 'repeated'
        ELSE 'ok'
    END AS status
FROM $csv_fields
WHERE layout = 'lookup' AND is_data
