-- uses: customer_spend_eur
-- uses: clean_orders
-- uses: load_fx_rates
-- uses: stacked_totals(lines=clean_orders, rates=load_fx_rates)
SELECT customer_id, total_spend_eur AS old_total_eur, total_eur AS new_total_eur,
    (total_eur - total_spend_eur)::DECIMAL(25, 2) AS change_eur
FROM customer_spend_eur
JOIN stacked_totals ON table_name = 'customer_spend_eur' AND group_key = customer_id
WHERE total_spend_eur IS DISTINCT FROM total_eur
