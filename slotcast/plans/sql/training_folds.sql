-- uses: training_set, feature_values
SELECT airport, bucket_start, week_no, fold,
       (count(*) FILTER (value IS NULL))::INT AS missing_features, t.actual_num_arrivals
FROM training_set t
JOIN feature_values USING (airport, bucket_start)
GROUP BY ALL
