-- uses: landed_cells
-- A text is a valid time if it is the standard spelling of the time that it casts to.
WITH valid AS (
    SELECT text, try_cast(text AS TIMESTAMP) AS time
    FROM (SELECT DISTINCT unnest([issued_text, arrival_text, departure_text]) AS text
          FROM landed_cells)
    WHERE length(text) = 19 AND text >= '0001'
      AND strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
)
SELECT c.*, i.time AS issue_time, a.time AS arrival_time, d.time AS departure_time,
       if(feed = 'runways', coalesce(a.time, d.time), i.time) AS row_time
FROM landed_cells c
LEFT JOIN valid i ON i.text = issued_text
LEFT JOIN valid a ON a.text = arrival_text
LEFT JOIN valid d ON d.text = departure_text
