-- uses: point_in_time_features
-- The recurrence written out: an error that is n cycles old has weight 0.2 * 0.8^n.
WITH cycles AS (
    SELECT *, row_number() OVER (PARTITION BY airport ORDER BY anchor) AS n
    FROM (SELECT airport, bucket_start - to_minutes(15 * horizon) AS anchor,
                 sum(actual_num_arrivals - combined_arrivals)::BIGINT AS cycle_error
          FROM point_in_time_features
          WHERE actual_num_arrivals IS NOT NULL
          GROUP BY ALL)
), smoothed AS (
    SELECT c.airport, c.anchor, c.cycle_error,
           sum(0.2 * pow(0.8, c.n - old.n) * old.cycle_error) AS bias_after
    FROM cycles c
    JOIN cycles old ON old.airport = c.airport AND old.n <= c.n
    GROUP BY ALL
)
SELECT airport, anchor, cycle_error,
       lag(bias_after, 1, 0) OVER (PARTITION BY airport ORDER BY anchor) AS bias_before, bias_after
FROM smoothed
