-- uses: message_errors
SELECT feed, airport,
       least(date_diff('second', issue_time, landed_at) // 1800 * 30, 360)::INT AS lead_minutes,
       count(*) AS messages, avg(seconds_off) AS mean_error,
       avg(abs(seconds_off)) AS mean_abs_error, median(abs(seconds_off)) AS median_abs_error,
       avg((time_bucket(INTERVAL 15 MINUTE, estimate)
            = time_bucket(INTERVAL 15 MINUTE, landed_at))::INT) AS same_bucket_share
FROM (SELECT DISTINCT * FROM message_errors)
GROUP BY ALL
