WITH owners AS (
    FROM stations WHERE valid_to IS NULL QUALIFY id = max(id) OVER (PARTITION BY short_name)
), days AS (
    SELECT short_name, owners.station_id, isodow(ride_date) >= 6 AS weekend, capacity,
        bikes_needed, docks_needed
    FROM {{ station_daily_imbalance }} needs JOIN owners ON short_name = needs.station_id
), stocks AS (
    SELECT DISTINCT short_name, unnest(generate_series(0, capacity)) AS stock FROM owners
), tried AS (
    SELECT *, bikes_needed <= stock AND docks_needed <= capacity - stock AS covers
    FROM days LEFT JOIN stocks USING (short_name)
)
SELECT station_id, weekend, count(*) AS day_count, capacity,
    stock + (capacity - stock - coalesce(max(docks_needed) FILTER (covers), 0)) // 2 AS opening_bikes,
    avg(covers::INT) AS covered_share,
    10 * sum(covers::INT) >= 9 * count(*) AS self_sufficient
FROM tried
GROUP BY short_name, station_id, weekend, capacity, stock
QUALIFY row_number() OVER (PARTITION BY short_name, weekend ORDER BY covered_share DESC, stock) = 1
