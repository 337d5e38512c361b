-- uses: messages, movements
WITH landings AS (
    SELECT DISTINCT airport, gufi, moved_at AS landed_at
    FROM movements
    WHERE direction = 'arrival' AND gufi != ''
), estimates AS (
    SELECT DISTINCT * FROM messages WHERE feed = 'tfm' AND estimate IS NOT NULL
)
SELECT l.airport, l.gufi, landed_at, count(estimate) AS n_matches,
       first(estimate ORDER BY issue_time, estimate DESC) AS first_estimate,
       first(estimate ORDER BY issue_time DESC, estimate DESC) AS last_estimate,
       date_diff('second', landed_at, last_estimate) AS error_seconds
FROM landings l
LEFT JOIN estimates e
    ON e.airport = l.airport AND e.gufi = l.gufi
   AND issue_time >= landed_at - INTERVAL 3 HOUR AND issue_time < landed_at
GROUP BY l.airport, l.gufi, landed_at
