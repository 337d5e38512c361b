WITH split_ids AS (
    SELECT *, if(regexp_full_match(request_id, '[^_]+_[0-9]{6}_[0-9]{4}_[0-9]{1,4}'),
                 string_split(request_id, '_'), NULL) AS parts
    FROM forecast_requests
), timed AS (
    SELECT *, try_strptime('20' || parts[2] || ' ' || parts[3], '%Y%m%d %H%M') AS base_time
    FROM split_ids
)
SELECT row_no, request_id, preset_value, base_time,
       if(base_time IS NULL, NULL, parts[1]) AS airport,
       base_time + to_minutes(parts[4]::INT - 15) AS bucket_start
FROM timed
