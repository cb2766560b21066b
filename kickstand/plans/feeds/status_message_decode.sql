WITH decoded AS (SELECT DISTINCT * EXCLUDE (logged_at) FROM {{ status_deliveries }})
FROM decoded WHERE outcome = 'ok'
UNION ALL BY NAME
SELECT log_offset, outcome FROM decoded WHERE outcome <> 'ok'
