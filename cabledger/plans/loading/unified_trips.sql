-- Both trip tables in one, marked by the year of their layout.
SELECT 2024 AS data_year, * FROM zone_trips
UNION ALL BY NAME
SELECT 2015 AS data_year, * FROM coord_trips
