-- Jams, found by walking from every spot to all later spots that it can reach.
WITH RECURSIVE spots AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY spot_hour, cell_lat, cell_lon) AS spot
    FROM (
        SELECT date_trunc('hour', tpep_pickup_datetime) AS spot_hour, from_lat AS cell_lat, from_lon AS cell_lon,
            count(*) AS trips
        FROM $measurable_trips
        WHERE congested = 1
        GROUP BY ALL
    )
),
touching AS MATERIALIZED (
    SELECT a.spot, b.spot AS neighbour
    FROM (SELECT *, unnest([-1, 0, 1]) AS shift FROM spots) a
    JOIN spots b ON b.spot_hour = a.spot_hour + to_hours(shift)
        AND abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
),
reached AS (
    SELECT spot AS origin, spot FROM spots
    UNION
    SELECT origin, neighbour FROM reached JOIN touching USING (spot) WHERE neighbour > origin
)
SELECT
    min(spot_hour) AS first_hour, arg_min(cell_lat, spot) AS cell_lat, arg_min(cell_lon, spot) AS cell_lon,
    max(spot_hour) AS last_hour, count(*) AS spots, sum(trips)::BIGINT AS congested_trips
FROM spots JOIN (SELECT spot, min(origin) AS episode FROM reached GROUP BY spot) USING (spot)
GROUP BY episode
