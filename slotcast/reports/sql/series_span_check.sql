-- uses: flight_estimates
WITH estimates AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, estimate) AS bucket,
           abs(date_diff('second', issue_time, estimate)) > 24 * 3600 AS wild
    FROM (SELECT airport, unnest(['tfm', 'tbfm']) AS feed,
                 unnest([tfm_arrival, tbfm_arrival]) AS estimate,
                 unnest([tfm_timestamp, tbfm_timestamp]) AS issue_time
          FROM flight_estimates)
    WHERE estimate IS NOT NULL
)
SELECT airport, feed, count(*) AS estimates, count(*) FILTER (wild) AS wild_estimates,
       min(bucket) AS first_bucket, max(bucket) AS last_bucket,
       date_diff('minute', min(bucket), max(bucket)) // 15 + 1 AS span_buckets,
       count(DISTINCT bucket) AS occupied_buckets,
       coalesce(date_diff('minute', min(bucket) FILTER (NOT wild), max(bucket) FILTER (NOT wild))
                // 15 + 1, 0) AS tame_span_buckets
FROM estimates
GROUP BY airport, feed
