-- uses: eur_lines
WITH lacking AS (
    SELECT sku, count(*) AS unknown_lines,
        (sum(eur) FILTER (status = 'completed'))::DECIMAL(25, 2) AS unknown_revenue_eur
    FROM eur_lines
    WHERE sku <> '' AND category = 'Unknown'
    GROUP BY sku
), proposals AS (
    SELECT sku, category, count(*) AS lines
    FROM eur_lines
    WHERE category NOT IN ('Unknown', '')
    GROUP BY sku, category
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY lines DESC, category) = 1
)
SELECT sku, unknown_lines, category AS proposed_category, coalesce(lines, 0) AS supporting_lines, unknown_revenue_eur
FROM lacking
LEFT JOIN proposals USING (sku)
