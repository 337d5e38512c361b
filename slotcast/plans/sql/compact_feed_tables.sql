-- uses: typed_rows
SELECT feed, airport, split, gufi, issue_time, arrival_time, departure_time,
       count(*) AS copies, min(file_date) AS first_file_date
FROM typed_rows
WHERE row_time IS NOT NULL
GROUP BY ALL
