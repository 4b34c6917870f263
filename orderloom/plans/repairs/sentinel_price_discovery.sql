-- uses: typed(rows=orders_raw)
SELECT typed_price AS unit_price, count(*) AS odd_rows,
    count(DISTINCT sku) AS skus, count(DISTINCT category) AS categories
FROM (
    SELECT *, typed_price::DECIMAL(28, 4) AS price, quantile_disc(price, 0.5) OVER (PARTITION BY sku, currency) AS usual
    FROM typed
    WHERE sku <> '' AND typed_price > 0
)
WHERE price >= 20 * usual OR 20 * price <= usual
GROUP BY typed_price
HAVING skus >= 3 AND categories >= 2
