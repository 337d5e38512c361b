-- uses: typed_rows
WITH lateness AS (
    SELECT feed, airport, (file_date - row_time::DATE)::INT AS days_late,
           cume_dist() OVER (PARTITION BY feed, airport ORDER BY days_late) AS share
    FROM typed_rows
    WHERE row_time IS NOT NULL
)
SELECT feed, airport, days_late, count(*) AS n_rows, max(share) AS cumulative_share
FROM lateness
GROUP BY ALL
