-- uses: eur_lines
SELECT country,
    CASE WHEN status = 'completed' AND customer_id IS NOT NULL THEN 'customer'
         WHEN status = 'completed' THEN 'no_customer'
         WHEN status = 'refunded' THEN 'refunded'
         ELSE 'other_status'
    END AS bucket,
    category IN ('Books', 'Electronics') AS in_scope,
    count(*) AS lines,
    count(*) - count(eur) AS unconverted_lines,
    sum(eur)::DECIMAL(25, 2) AS amount_eur
FROM eur_lines
GROUP BY ALL
