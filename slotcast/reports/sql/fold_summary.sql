-- uses: training_set
SELECT airport, model AS fold,
       count(*) FILTER (t.fold = model) AS held_out_rows,
       count(*) FILTER (t.fold != model) AS training_rows,
       min(bucket_start) FILTER (t.fold = model) AS first_held_out,
       max(bucket_start) FILTER (t.fold = model) AS last_held_out,
       avg(actual_num_arrivals) FILTER (t.fold = model) AS held_out_mean,
       avg(actual_num_arrivals) FILTER (t.fold != model) AS training_mean,
       trainable
FROM (SELECT *, unnest([1, 2, 3, 4]) AS model FROM training_set) t
GROUP BY airport, model, trainable
