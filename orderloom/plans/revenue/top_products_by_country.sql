-- uses: eur_lines
SELECT country, category,
    (row_number() OVER (PARTITION BY country, category ORDER BY revenue_eur DESC, sku))::INTEGER AS position,
    sku, units, revenue_eur
FROM (
    SELECT country, category, sku, sum(qty)::BIGINT AS units, sum(eur)::DECIMAL(25, 2) AS revenue_eur
    FROM eur_lines
    WHERE status = 'completed' AND sku <> '' AND eur IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 5
