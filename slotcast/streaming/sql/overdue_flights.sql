-- uses: messages, first_landings
WITH latest AS (
    SELECT *
    FROM (SELECT *, max(issue_time) OVER (PARTITION BY airport) AS clock
          FROM messages
          WHERE feed = 'tfm')
    WHERE gufi != '' AND estimate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airport, gufi
                               ORDER BY issue_time DESC, estimate DESC) = 1
)
SELECT airport, gufi, issue_time AS last_issued, estimate AS expected_at,
       date_diff('second', estimate, clock) AS overdue_seconds
FROM latest
ANTI JOIN first_landings USING (airport, gufi)
WHERE overdue_seconds > 2 * 3600
