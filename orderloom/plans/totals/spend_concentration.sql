-- uses: customer_spend_eur
SELECT row_number() OVER ranking AS position, *,
    (sum(total_spend_eur) OVER ranking)::DECIMAL(35, 2) AS cumulative_eur,
    cumulative_eur / nullif(sum(total_spend_eur) OVER (), 0) AS cumulative_share
FROM customer_spend_eur
WINDOW ranking AS (ORDER BY total_spend_eur DESC NULLS FIRST, customer_id)
