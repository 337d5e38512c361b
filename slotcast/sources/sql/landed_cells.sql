SELECT 'tfm' AS feed, airport, split, file_date, coalesce(gufi, '') AS gufi,
       issued_at AS issued_text, arrival_runway_estimated_time AS arrival_text,
       NULL::VARCHAR AS departure_text
FROM tfm_messages
UNION ALL
SELECT 'tbfm', airport, split, file_date, coalesce(gufi, ''), issued_at, arrival_runway_sta, NULL
FROM tbfm_messages
UNION ALL
SELECT 'runways', airport, split, file_date, coalesce(gufi, ''), NULL,
       arrival_runway_actual_time, departure_runway_actual_time
FROM runway_reports
