-- uses: landed_cells
WITH calendar AS (
    SELECT airport, day::DATE AS file_date, unnest(['tfm', 'tbfm', 'runways']) AS feed
    FROM (SELECT airport,
                 unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY)) AS day
          FROM landed_cells
          GROUP BY airport)
), missing AS (
    SELECT *,
           file_date - (row_number() OVER (PARTITION BY airport, feed ORDER BY file_date))::INT
               AS run
    FROM calendar
    ANTI JOIN landed_cells USING (airport, feed, file_date)
)
SELECT airport, feed, min(file_date) AS first_date, max(file_date) AS last_date,
       count(*)::INT AS n_days,
       NOT EXISTS (FROM landed_cells c WHERE c.airport = m.airport AND c.feed = m.feed)
           AS feed_absent
FROM missing m
GROUP BY airport, feed, run
