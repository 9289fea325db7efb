-- Valid trips that name both of their zones.
SELECT * FROM $valid_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
