-- uses: eur_lines
WITH sales AS (
    SELECT * FROM eur_lines WHERE status = 'completed' AND order_id <> '' AND sku <> ''
), cells AS (
    SELECT DISTINCT order_id, sku, name, value
    FROM (SELECT COLUMNS(* EXCLUDE (line_total, rate_date, rate_to_eur, eur))::VARCHAR FROM sales)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (order_id, sku))))
), differences AS (
    SELECT order_id, sku, string_agg(name, ',' ORDER BY name) AS differing_columns
    FROM (SELECT order_id, sku, name FROM cells GROUP BY ALL HAVING count(*) > 1)
    GROUP BY ALL
)
SELECT order_id, sku, count(*) AS versions, differing_columns,
    sum(eur)::DECIMAL(25, 2) AS counted_eur, (sum(eur) - max(eur))::DECIMAL(25, 2) AS excess_eur
FROM sales
JOIN differences USING (order_id, sku)
GROUP BY order_id, sku, differing_columns
