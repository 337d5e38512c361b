-- uses: flight_estimates, point_in_time_estimates, parsed_requests
-- The forecast counts twice: from each flight's 'latest' estimates, and from the 'anchored' ones.
WITH counted AS (
    SELECT 'latest' AS seen, airport, source, time_bucket(INTERVAL 15 MINUTE, estimate) AS bucket
    FROM flight_estimates
    UNPIVOT (estimate FOR source IN (tfm_arrival, tbfm_arrival, combined_tbfm_tfm))
    UNION ALL
    SELECT 'anchored', airport, source, time_bucket(INTERVAL 15 MINUTE, estimate)
    FROM point_in_time_estimates
    UNPIVOT (estimate FOR source IN (tfm_arrival, tbfm_arrival, combined_tbfm_tfm))
    WHERE estimate >= anchor AND estimate < anchor + INTERVAL 3 HOUR
), grid AS (
    SELECT DISTINCT seen, airport,
           unnest(generate_series(min(c.bucket), max(c.bucket), INTERVAL 15 MINUTE)) AS bucket
    FROM counted c
    GROUP BY seen, airport, source
)
SELECT seen, airport, bucket AS bucket_start,
       if(bucket IN (SELECT r.bucket_start FROM parsed_requests r), 'test', 'train') AS split,
       count(*) FILTER (source = 'tfm_arrival') AS tfm_arrivals,
       count(*) FILTER (source = 'tbfm_arrival') AS tbfm_arrivals,
       count(*) FILTER (source = 'combined_tbfm_tfm') AS combined_arrivals,
       hour(bucket)::INT AS hour_of_day, (minute(bucket) // 15)::INT AS minute_interval
FROM grid
LEFT JOIN counted USING (seen, airport, bucket)
WHERE hour(bucket) % 4 != 0
GROUP BY seen, airport, bucket
