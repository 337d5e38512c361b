-- uses: expected_counts_by_view, movement_counts
WITH buckets AS (
    SELECT *, time_bucket(INTERVAL 4 HOUR, bucket_start) + INTERVAL 1 HOUR AS anchor,
           (hour_of_day % 4 - 1) * 4 + minute_interval AS horizon
    FROM expected_counts_by_view
), later AS (
    SELECT seen, airport, bucket_start, lead(COLUMNS('.*_arrivals')) OVER w AS 'next_\0'
    FROM buckets
    WHERE seen = 'anchored' OR horizon != 11
    WINDOW w AS (PARTITION BY seen, airport, split, if(seen = 'anchored', anchor, NULL)
                 ORDER BY bucket_start)
), earlier AS (
    SELECT seen, airport, bucket_start, lag(COLUMNS('.*_arrivals')) OVER w AS 'prev_\0'
    FROM buckets
    WHERE seen = 'anchored' OR horizon != 0
    WINDOW w AS (PARTITION BY seen, airport, split, if(seen = 'anchored', anchor, NULL)
                 ORDER BY bucket_start)
), slots AS (
    SELECT DISTINCT airport, split, anchor,
           unnest(range(anchor - INTERVAL 1 HOUR, anchor, INTERVAL 15 MINUTE)) AS bucket_start
    FROM buckets
), lookback AS (
    SELECT airport, split, anchor, list(a.movements ORDER BY bucket_start) AS landed,
           list(d.movements ORDER BY bucket_start) AS departed
    FROM slots
    LEFT JOIN (FROM movement_counts WHERE direction = 'arrival') a
        USING (airport, split, bucket_start)
    LEFT JOIN (FROM movement_counts WHERE direction = 'departure') d
        USING (airport, split, bucket_start)
    GROUP BY ALL
)
SELECT seen, airport, bucket_start, split, tfm_arrivals, tbfm_arrivals, combined_arrivals,
       (isodow(bucket_start) - 1)::INT AS day_of_week, hour(anchor)::INT AS floor_hour, horizon,
       next_tfm_arrivals, prev_tfm_arrivals, next_tbfm_arrivals, prev_tbfm_arrivals,
       next_combined_arrivals, prev_combined_arrivals,
       departed[1] AS floor_num_departures_1, departed[2] AS floor_num_departures_2,
       departed[3] AS floor_num_departures_3, departed[4] AS floor_num_departures_4,
       landed[1] AS floor_num_arrivals_1, landed[2] AS floor_num_arrivals_2,
       landed[3] AS floor_num_arrivals_3, landed[4] AS floor_num_arrivals_4,
       list_sum(landed)::BIGINT AS total_floor_arrivals,
       list_sum(departed)::BIGINT AS total_floor_departures,
       movements AS actual_num_arrivals
FROM buckets
LEFT JOIN later USING (seen, airport, bucket_start)
LEFT JOIN earlier USING (seen, airport, bucket_start)
JOIN lookback USING (airport, split, anchor)
LEFT JOIN (FROM movement_counts WHERE direction = 'arrival' AND split = 'train')
    USING (airport, split, bucket_start)
