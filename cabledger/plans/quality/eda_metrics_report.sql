-- The overview figures of both years.
WITH trips AS $unified_trips,
null_rates AS (
    SELECT 2015 AS data_year, * FROM (SELECT 100 * avg((COLUMNS(*) IS NULL)::INT) FROM coord_trips)
        UNPIVOT INCLUDE NULLS (metric_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 2024, * FROM (SELECT 100 * avg((COLUMNS(*) IS NULL)::INT) FROM zone_trips)
        UNPIVOT INCLUDE NULLS (metric_value FOR column_name IN (COLUMNS(*)))
),
zoned AS (SELECT * FROM zone_trips LEFT JOIN $zone_labels ON locationid = pulocationid)
SELECT data_year, 'null_pct' AS metric, column_name, NULL::BIGINT AS item, NULL::VARCHAR AS zone_name, metric_value
FROM null_rates
UNION ALL
SELECT data_year, 'hour_trips', NULL, hour(tpep_pickup_datetime), NULL, count(*) FROM trips GROUP BY 1, 4
UNION ALL
SELECT 2015, 'negative_totals', NULL, NULL, NULL, count(*) FROM coord_trips WHERE total_amount < 0
UNION ALL
SELECT 2024, 'negative_totals', NULL, NULL, NULL, count(*) FROM zone_trips WHERE total_amount < 0
UNION ALL
SELECT 2024, 'day_trips', NULL, day(tpep_pickup_datetime), NULL, count(*) FROM zone_trips GROUP BY 4
UNION ALL
SELECT 2024, 'joinability_pct', NULL, NULL, NULL, 100 * avg((locationid IS NOT NULL)::INT) FROM zoned
UNION ALL (
    SELECT 2024, 'top_zone', NULL, locationid, zone_name, count(*)
    FROM zoned
    WHERE locationid IS NOT NULL
    GROUP BY locationid, zone_name
    ORDER BY count(*) DESC, locationid
    LIMIT 10
)
