-- uses: training_set
SELECT airport, model, horizon, avg(actual_num_arrivals - combined_arrivals) AS shift
FROM (SELECT *, unnest([1, 2, 3, 4]) AS model FROM training_set WHERE trainable)
WHERE fold != model
GROUP BY ALL
