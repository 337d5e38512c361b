-- uses: messages
WITH latest AS (
    SELECT *, date_trunc('hour', issue_time) + INTERVAL 1 HOUR AS anchor
    FROM messages
    QUALIFY row_number() OVER (PARTITION BY feed, airport, gufi, anchor
                               ORDER BY issue_time DESC, estimate DESC NULLS LAST) = 1
)
SELECT airport, gufi, anchor, t.estimate AS tfm_arrival, t.issue_time AS tfm_timestamp,
       b.estimate AS tbfm_arrival, b.issue_time AS tbfm_timestamp,
       if(b.issue_time IS NULL, t.estimate, b.estimate) AS combined_tbfm_tfm
FROM (FROM latest WHERE feed = 'tfm') t
FULL JOIN (FROM latest WHERE feed = 'tbfm') b USING (airport, gufi, anchor)
