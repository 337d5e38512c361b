-- uses: movements
SELECT airport, time_bucket(INTERVAL 15 MINUTE, moved_at) - to_minutes(back) AS window_start,
       count(DISTINCT (gufi, moved_at)) AS arrivals
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM movements)
WHERE direction = 'arrival' AND file_date <= moved_at::DATE + 1
GROUP BY ALL
