-- uses: movements
SELECT airport, gufi, min(moved_at) AS landed_at
FROM movements
WHERE direction = 'arrival' AND gufi != ''
GROUP BY ALL
