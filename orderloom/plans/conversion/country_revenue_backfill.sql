-- uses: lines_per_payload
-- uses: rates_per_payload
-- uses: converted(lines=lines_per_payload, rates=rates_per_payload)
SELECT payload_id, fetched_at, country,
    sum(eur)::DECIMAL(25, 2) AS total_revenue_eur,
    coalesce(sum(eur) > 40000, false) AS above_threshold
FROM converted
GROUP BY ALL
