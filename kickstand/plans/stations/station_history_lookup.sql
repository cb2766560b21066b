WITH pages AS {{ station_history_pages }}
SELECT station_id, row_number() OVER (ORDER BY observed_at DESC)::INT AS position,
    * EXCLUDE (station_id, page_no)
FROM pages
WHERE page_no = 2
    AND station_id = (SELECT station_id FROM pages GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
