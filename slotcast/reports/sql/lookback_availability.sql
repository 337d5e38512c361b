-- uses: feature_table
SELECT airport, bucket_start - to_minutes(15 * horizon) AS anchor, count(*) AS n_buckets,
       sum(combined_arrivals)::BIGINT AS expected_arrivals,
       total_floor_arrivals, total_floor_departures,
       CASE WHEN coalesce(total_floor_arrivals, total_floor_departures) IS NULL THEN 'no_data'
            WHEN total_floor_arrivals + total_floor_departures IS NULL THEN 'partial'
            WHEN total_floor_arrivals + total_floor_departures = 0 THEN 'silent'
            ELSE 'ok' END AS status
FROM feature_table
WHERE split = 'test'
GROUP BY ALL
