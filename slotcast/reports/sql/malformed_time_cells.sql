-- uses: typed_rows
WITH cells AS (
    SELECT feed, airport, split, file_date, gufi,
           unnest(['issued_at',
                   CASE feed WHEN 'tfm' THEN 'arrival_runway_estimated_time'
                             WHEN 'tbfm' THEN 'arrival_runway_sta'
                             ELSE 'arrival_runway_actual_time' END,
                   'departure_runway_actual_time']) AS column_name,
           unnest([issued_text, arrival_text, departure_text]) AS cell_text,
           unnest([issue_time, arrival_time, departure_time]) AS parsed
    FROM typed_rows
)
SELECT * EXCLUDE (parsed) FROM cells WHERE cell_text != '' AND parsed IS NULL
