-- uses: typed_rows, parsed_requests
SELECT feed, airport, time_bucket(INTERVAL 4 HOUR, row_time) + INTERVAL 1 HOUR AS anchor,
       count(*) FILTER (hour(row_time) % 4 = 0) AS input_hour_rows,
       count(*) FILTER (hour(row_time) % 4 != 0) AS forecast_hour_rows,
       min(file_date) AS first_file_date
FROM typed_rows
WHERE split = 'train'
  AND time_bucket(INTERVAL 4 HOUR, row_time)
      IN (SELECT time_bucket(INTERVAL 4 HOUR, bucket_start) FROM parsed_requests)
GROUP BY ALL
