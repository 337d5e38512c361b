-- uses: feature_values
WITH shares AS (
    SELECT *,
           count(*) FILTER (split = 'train') OVER up_to
               / count(*) FILTER (split = 'train') OVER whole AS train_share,
           count(*) FILTER (split = 'test') OVER up_to
               / count(*) FILTER (split = 'test') OVER whole AS test_share
    FROM feature_values
    WINDOW whole AS (PARTITION BY airport, feature),
           up_to AS (PARTITION BY airport, feature ORDER BY value NULLS FIRST)
)
SELECT airport, feature,
       avg((value IS NULL)::INT) FILTER (split = 'train') AS train_null_share,
       avg((value IS NULL)::INT) FILTER (split = 'test') AS test_null_share,
       max(abs(train_share - test_share)) AS ks_distance
FROM shares
GROUP BY ALL
HAVING count(DISTINCT split) = 2
