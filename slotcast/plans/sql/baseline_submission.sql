-- uses: baseline_offsets
WITH predictions AS (
    SELECT airport, bucket_start,
           total_floor_arrivals IS NULL AND total_floor_departures IS NULL AS no_data,
           if(no_data, 0, combined_arrivals + coalesce(mean_shift, 0)) AS prediction
    FROM feature_table
    LEFT JOIN (SELECT airport, horizon, sum(shift) / 4 AS mean_shift
               FROM baseline_offsets GROUP BY ALL) USING (airport, horizon)
    WHERE split = 'test' AND airport IN (SELECT airport FROM baseline_offsets)
), answers AS (
    SELECT *, coalesce(prediction, preset_value) AS answer
    FROM parsed_requests
    LEFT JOIN predictions USING (airport, bucket_start)
)
SELECT row_no, request_id,
       CASE no_data WHEN true THEN 'no_data' WHEN false THEN 'model' ELSE 'preset' END AS origin,
       if(answer = 99 OR answer < 0, 0, answer) AS forecast_value
FROM answers
