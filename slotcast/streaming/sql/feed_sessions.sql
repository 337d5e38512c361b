-- uses: messages
WITH marked AS (
    SELECT *, issue_time > lag(issue_time) OVER (PARTITION BY feed, airport ORDER BY issue_time)
                           + INTERVAL 30 MINUTE AS starts
    FROM messages
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY feed, airport ORDER BY issue_time) AS n
    FROM marked
)
SELECT feed, airport, min(issue_time) AS session_start, max(issue_time) AS session_end,
       count(*) AS messages
FROM numbered
GROUP BY feed, airport, n
