-- uses: messages, first_landings
SELECT *, date_diff('second', landed_at, estimate) AS seconds_off
FROM messages
JOIN first_landings USING (airport, gufi)
WHERE issue_time < landed_at AND estimate IS NOT NULL
