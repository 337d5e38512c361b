-- uses: feature_table
SELECT *
FROM feature_table
UNPIVOT INCLUDE NULLS (
    value FOR feature IN (COLUMNS(* EXCLUDE (airport, bucket_start, split, actual_num_arrivals)))
)
