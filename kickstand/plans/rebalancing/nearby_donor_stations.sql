SELECT station_id,
    row_number() OVER (PARTITION BY station_id ORDER BY metres, donor_id)::INT AS donor_rank,
    donor_id, metres, spare_bikes
FROM {{ donor_pairs }}
QUALIFY donor_rank <= 3
