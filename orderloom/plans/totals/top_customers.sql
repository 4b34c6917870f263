-- uses: customer_spend_eur
SELECT (row_number() OVER (ORDER BY total_spend_eur DESC, customer_id))::INTEGER AS position, *
FROM customer_spend_eur
WHERE total_spend_eur IS NOT NULL
QUALIFY position <= 10
