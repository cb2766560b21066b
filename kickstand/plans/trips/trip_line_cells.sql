-- The lines of the CSV files, cut into unquoted cells.
SELECT *,
    list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
    ) AS cells
FROM trip_csv_lines
WHERE file_name LIKE '%.csv'
