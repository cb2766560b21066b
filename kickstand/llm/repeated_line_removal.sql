WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
contents AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines
),
removed AS (
    SELECT doc_id, number, true AS gone
    FROM contents
    WHERE content <> ''
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
)
SELECT doc_id,
       count(*) AS n_lines,
       count(gone) AS n_removed,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
FROM lines LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
