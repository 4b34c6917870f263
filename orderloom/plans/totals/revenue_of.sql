-- Country revenue over the converted lines {lines}.
SELECT country, sum(eur)::DECIMAL(25, 2) AS total_revenue_eur, coalesce(sum(eur) > 40000, false) AS above_threshold
FROM {lines}
WHERE status = 'completed' AND category IN ('Books', 'Electronics')
GROUP BY ALL
