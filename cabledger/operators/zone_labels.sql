-- One name and borough per zone id.
SELECT locationid, min(zone) AS zone_name, min(borough) AS borough
FROM zone_lookup
WHERE locationid IS NOT NULL
GROUP BY locationid
