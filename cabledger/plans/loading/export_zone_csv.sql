-- An export changes nothing, and leaves out only the trips with a flag that CSV cannot carry.
SELECT * FROM zone_trips WHERE coalesce(regexp_full_match(store_and_fwd_flag, '[^\r\n\x00]+'), true)
