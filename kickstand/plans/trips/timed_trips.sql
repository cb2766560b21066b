SELECT *, epoch_us(ended_at) - epoch_us(started_at) AS micros,
    sign(micros) * ((abs(micros) + 500000) // 1000000) AS whole_seconds
FROM trips
