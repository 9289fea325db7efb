-- Twenty PageRank iterations over the full matrix of zones.
WITH RECURSIVE routes AS MATERIALIZED (
    SELECT pulocationid, dolocationid, count(*) AS trips FROM $routed_trips GROUP BY ALL
),
zones AS MATERIALIZED (
    SELECT locationid, sum(departures)::BIGINT AS departures, sum(arrivals)::BIGINT AS arrivals, count(*) OVER () AS n
    FROM (SELECT pulocationid, trips, 0 FROM routes UNION ALL SELECT dolocationid, 0, trips FROM routes)
        ends(locationid, departures, arrivals)
    GROUP BY locationid
),
shares AS MATERIALIZED (
    SELECT
        a.locationid AS origin, b.locationid AS destination, n,
        CASE WHEN a.departures = 0 THEN 1 / n ELSE coalesce(trips, 0) / a.departures END AS share
    FROM zones a JOIN zones b USING (n)
    LEFT JOIN routes ON pulocationid = a.locationid AND dolocationid = b.locationid
),
scores AS (
    SELECT 0 AS iteration, locationid, 1 / n AS score FROM zones
    UNION ALL
    SELECT iteration + 1, destination, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN shares ON origin = locationid
    WHERE iteration < 20
    GROUP BY iteration, destination, n
)
SELECT locationid, score, departures, arrivals FROM scores JOIN zones USING (locationid) WHERE iteration = 20
