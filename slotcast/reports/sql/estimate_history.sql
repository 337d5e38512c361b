-- uses: messages
WITH issues AS (
    SELECT feed, airport, gufi, issue_time, max(estimate) AS estimate
    FROM messages
    WHERE gufi != ''
    GROUP BY ALL
), marked AS (
    SELECT *, row_number() OVER w = 1 OR estimate IS DISTINCT FROM lag(estimate) OVER w AS starts
    FROM issues
    WINDOW w AS (PARTITION BY feed, airport, gufi ORDER BY issue_time)
), versions AS (
    SELECT feed, airport, gufi, version_no, estimate, min(issue_time) AS valid_from,
           count(*) AS issue_times
    FROM (SELECT *, count(*) FILTER (starts)
                        OVER (PARTITION BY feed, airport, gufi ORDER BY issue_time) AS version_no
          FROM marked)
    GROUP BY ALL
)
SELECT feed, airport, gufi, version_no, valid_from, lead(valid_from) OVER w AS valid_to, estimate,
       issue_times, date_diff('second', lag(estimate) OVER w, estimate) AS shift_seconds
FROM versions
WINDOW w AS (PARTITION BY feed, airport, gufi ORDER BY version_no)
