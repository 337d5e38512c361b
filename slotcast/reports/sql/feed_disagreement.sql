-- uses: messages
WITH issues AS (
    SELECT feed, airport, gufi, issue_time, max(estimate) AS estimate
    FROM messages
    WHERE gufi != '' AND estimate IS NOT NULL
    GROUP BY ALL
)
SELECT b.airport, b.gufi, b.issue_time AS tbfm_timestamp, b.estimate AS tbfm_arrival,
       t.issue_time AS tfm_timestamp, t.estimate AS tfm_arrival,
       date_diff('second', t.estimate, b.estimate) AS gap_seconds
FROM (FROM issues WHERE feed = 'tbfm') b
ASOF LEFT JOIN (FROM issues WHERE feed = 'tfm') t
    ON b.airport = t.airport AND b.gufi = t.gufi AND b.issue_time >= t.issue_time
