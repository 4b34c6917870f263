SELECT channel, silent_from, resumed_at, micros // 1000000 AS silent_seconds
FROM (
    SELECT channel, received_at AS silent_from,
        lead(received_at) OVER (PARTITION BY channel ORDER BY received_at) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(received_at) OVER ())) - epoch_us(received_at) AS micros
    FROM (SELECT DISTINCT channel, received_at FROM order_feed)
)
WHERE micros > 10800000000
