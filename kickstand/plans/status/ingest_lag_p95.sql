SELECT timezone('UTC', ingested_at)::DATE AS ingest_date, count(*) AS row_count,
    quantile_cont(delay, 0.5) AS p50_seconds, quantile_cont(delay, 0.95) AS p95_seconds,
    max(delay) AS max_seconds, count(*) FILTER (delay > 300) AS late_rows,
    count(*) FILTER (delay < 0) AS early_rows
FROM (
    SELECT *, (epoch_us(ingested_at) - epoch_us(observed_at)) / 1e6 AS delay
    FROM station_status_snapshots
)
GROUP BY 1
