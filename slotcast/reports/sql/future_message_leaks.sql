-- uses: flight_estimates
WITH counted AS (
    SELECT *, time_bucket(INTERVAL 4 HOUR, estimate) AS cycle_start,
           cycle_start + INTERVAL 1 HOUR AS anchor
    FROM (SELECT airport, unnest(['tfm', 'tbfm', 'combined']) AS source,
                 unnest([tfm_arrival, tbfm_arrival, combined_tbfm_tfm]) AS estimate,
                 unnest([tfm_timestamp, tbfm_timestamp, coalesce(tbfm_timestamp, tfm_timestamp)])
                     AS issue_time
          FROM flight_estimates)
    WHERE estimate >= anchor
)
SELECT airport, source, (date_diff('minute', anchor, estimate) // 15)::INT AS horizon,
       count(*) AS flights,
       count(*) FILTER (issue_time >= anchor) AS leaked,
       count(*) FILTER (issue_time >= cycle_start AND issue_time < anchor) AS timely,
       count(*) FILTER (issue_time < cycle_start) AS stale,
       leaked / flights AS leaked_share
FROM counted
GROUP BY airport, source, horizon
