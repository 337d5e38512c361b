-- uses: movements
WITH windows AS (
    SELECT airport, time_bucket(INTERVAL 15 MINUTE, moved_at) - to_minutes(back) AS window_start,
           count(DISTINCT (gufi, moved_at)) FILTER (direction = 'arrival') AS arrivals,
           count(DISTINCT (gufi, moved_at)) FILTER (direction = 'departure') AS departures
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM movements)
    GROUP BY ALL
)
SELECT airport,
       (row_number() OVER (PARTITION BY airport ORDER BY arrivals DESC, window_start))::INT
           AS peak_rank,
       window_start, arrivals, departures
FROM windows
WHERE arrivals > 0
QUALIFY peak_rank <= 10
