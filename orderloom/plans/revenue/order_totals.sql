-- uses: eur_lines
SELECT order_id, min(order_ts) AS order_ts,
    if(count(DISTINCT customer_id) = 1, min(customer_id), NULL) AS customer_id,
    count(*) AS lines,
    sum(qty)::BIGINT AS units,
    count(*) - count(eur) AS unconverted_lines,
    (sum(eur) FILTER (status = 'completed'))::DECIMAL(25, 2) AS completed_eur,
    (sum(eur) FILTER (status = 'refunded'))::DECIMAL(25, 2) AS refunded_eur
FROM eur_lines
WHERE order_id <> ''
GROUP BY order_id
