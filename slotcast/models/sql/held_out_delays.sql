-- uses: point_in_time_estimates, movements
WITH landings AS (
    SELECT airport, gufi, min(moved_at) AS landed_at
    FROM movements
    WHERE direction = 'arrival' AND split = 'train' AND gufi != ''
    GROUP BY ALL
)
SELECT airport, gufi, anchor, tfm_arrival,
       date_diff('second', tfm_arrival, landed_at) AS delay_seconds
FROM point_in_time_estimates
JOIN landings USING (airport, gufi)
WHERE tfm_arrival >= anchor AND tfm_arrival < anchor + INTERVAL 3 HOUR
  AND abs(delay_seconds) <= 3 * 3600
QUALIFY date_diff('hour', min(anchor) OVER (), anchor) // (7 * 24) % 4 = 3
