-- uses: baseline_offsets
WITH scored AS (
    SELECT airport, model, if(fold = model, 'test', 'train') AS subset, actual_num_arrivals AS y,
           combined_arrivals + coalesce(shift, 0) - actual_num_arrivals AS e
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS model FROM training_set WHERE trainable)
    LEFT JOIN baseline_offsets USING (airport, model, horizon)
), per_fold AS (
    SELECT airport, model AS fold, subset, count(*) AS n_rows, sqrt(avg(e * e)) AS rmse,
           avg(abs(e)) AS mae,
           if(min(y) = max(y), (sum(e * e) = 0)::DOUBLE, 1 - avg(e * e) / var_pop(y)) AS r2
    FROM scored
    GROUP BY airport, model, subset
)
SELECT * FROM per_fold
UNION ALL
SELECT airport, 0, subset, sum(n_rows)::BIGINT, avg(rmse), avg(mae), avg(r2)
FROM per_fold
GROUP BY airport, subset
