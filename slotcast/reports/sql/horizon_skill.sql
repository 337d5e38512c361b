-- uses: point_in_time_features
WITH errors AS (
    SELECT airport, horizon, unnest(['tfm', 'tbfm', 'combined', 'persistence']) AS forecaster,
           unnest([tfm_arrivals, tbfm_arrivals, combined_arrivals, total_floor_arrivals / 4])
               - actual_num_arrivals AS e
    FROM point_in_time_features
)
SELECT airport, forecaster, horizon, count(*) AS n_rows, avg(e) AS bias, avg(abs(e)) AS mae,
       sqrt(avg(e * e)) AS rmse
FROM errors
WHERE e IS NOT NULL
GROUP BY ALL
