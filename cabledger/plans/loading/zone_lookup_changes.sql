-- The zone ids whose presence or name differs between the stored lookup and its CSV edition.
WITH edition AS (
    SELECT locationid, zone FROM $zone_lookup_load WHERE status = 'ok'
), changes AS (
    SELECT
        coalesce(stored.locationid, edition.locationid) AS locationid,
        CASE WHEN stored.locationid IS NULL THEN 'new' WHEN edition.locationid IS NULL THEN 'gone' ELSE 'renamed' END
            AS change,
        stored.zone_name AS old_name,
        edition.zone AS new_name
    FROM $zone_labels AS stored
    FULL JOIN edition ON stored.locationid = edition.locationid
)
SELECT *, (SELECT count(*) FROM zone_trips WHERE pulocationid = locationid) AS pickups
FROM changes
WHERE change <> 'renamed' OR old_name IS DISTINCT FROM new_name
