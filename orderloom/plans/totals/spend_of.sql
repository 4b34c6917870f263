-- Customer spend over the converted lines {lines}.
SELECT customer_id, sum(eur)::DECIMAL(25, 2) AS total_spend_eur
FROM {lines}
WHERE status = 'completed' AND customer_id IS NOT NULL
GROUP BY ALL
