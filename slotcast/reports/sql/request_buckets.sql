-- uses: parsed_requests
SELECT row_no, airport, base_time, bucket_start,
       CASE WHEN base_time IS NULL THEN 'invalid'
            WHEN row_no > min(row_no) OVER (PARTITION BY airport, bucket_start) THEN 'repeat'
            WHEN minute(bucket_start) % 15 != 0 THEN 'off_grid'
            WHEN hour(bucket_start) % 4 = 0 THEN 'input_hour'
            ELSE 'ok' END AS status
FROM parsed_requests
