-- uses: feature_values
SELECT airport, feature, count(value) AS n_rows, count(*) - count(value) AS null_rows,
       avg(value) AS mean_value,
       nullif(corr(value, actual_num_arrivals), 'NaN'::DOUBLE) AS correlation
FROM feature_values
WHERE actual_num_arrivals IS NOT NULL
GROUP BY airport, feature
