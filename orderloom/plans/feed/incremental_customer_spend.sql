-- uses: customer_spend_eur
-- uses: merge_order_feed
-- uses: converted(lines=merge_order_feed, rates=fx_rates)
-- uses: spend_of(lines=converted)
SELECT customer_id,
    CASE WHEN earlier.customer_id IS NULL THEN 'inserted'
         WHEN later.customer_id IS NULL THEN 'deleted'
         ELSE 'updated'
    END AS action,
    earlier.total_spend_eur AS old_total_eur,
    later.total_spend_eur AS new_total_eur
FROM customer_spend_eur AS earlier
FULL JOIN spend_of AS later USING (customer_id)
WHERE action <> 'updated' OR old_total_eur IS DISTINCT FROM new_total_eur
