-- uses: messages
WITH latest AS (
    SELECT *, date_trunc('hour', issue_time) + INTERVAL 1 HOUR AS anchor
    FROM (SELECT *, unnest([15, 30, 45, 60]) AS cut_off FROM messages)
    WHERE hour(issue_time) % 4 = 0 AND minute(issue_time) < cut_off
    QUALIFY row_number() OVER (PARTITION BY feed, airport, gufi, anchor, cut_off
                               ORDER BY issue_time DESC, estimate DESC NULLS LAST) = 1
)
SELECT feed, airport, time_bucket(INTERVAL 15 MINUTE, estimate) AS bucket_start,
       count(*) FILTER (cut_off = 15) AS expected_15, count(*) FILTER (cut_off = 30) AS expected_30,
       count(*) FILTER (cut_off = 45) AS expected_45, count(*) FILTER (cut_off = 60) AS expected_60
FROM latest
WHERE estimate >= anchor AND estimate < anchor + INTERVAL 3 HOUR
GROUP BY ALL
