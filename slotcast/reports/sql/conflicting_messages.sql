-- uses: messages
WITH marked AS (
    SELECT *, max(issue_time) FILTER (hour(issue_time) % 4 = 0)
                  OVER (PARTITION BY feed, airport, gufi) AS latest
    FROM messages
)
SELECT feed, airport, gufi, issue_time, count(*) AS messages,
       count(DISTINCT [estimate]) AS distinct_estimates,
       min(estimate) AS least_estimate, max(estimate) AS chosen_estimate,
       bool_or(issue_time IS NOT DISTINCT FROM latest) AS decisive
FROM marked
GROUP BY ALL
HAVING distinct_estimates > 1
