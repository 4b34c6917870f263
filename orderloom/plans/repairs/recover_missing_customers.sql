-- uses: addressed_lines
WITH orders AS (
    SELECT order_id, min(customer_id) AS by_order FROM addressed_lines
    WHERE order_id <> ''
    GROUP BY ALL
    HAVING count(DISTINCT customer_id) = 1
), addresses AS (
    SELECT address, min(customer_id) AS by_email FROM addressed_lines
    GROUP BY ALL
    HAVING count(DISTINCT customer_id) = 1
)
SELECT order_id, sku, customer_email, currency, line_total, coalesce(by_order, by_email) AS recovered_customer_id,
    CASE WHEN by_order IS NOT NULL THEN 'order' WHEN by_email IS NOT NULL THEN 'email' ELSE 'none' END AS method
FROM addressed_lines
LEFT JOIN orders USING (order_id)
LEFT JOIN addresses USING (address)
WHERE customer_id IS NULL
