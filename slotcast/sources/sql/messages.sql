-- uses: typed_rows
SELECT feed, airport, gufi, issue_time, arrival_time AS estimate
FROM typed_rows
WHERE feed != 'runways' AND issue_time IS NOT NULL
