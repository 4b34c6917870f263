-- uses: clean_orders
-- uses: feed_in_force
SELECT *, 'stored' AS origin FROM clean_orders ANTI JOIN feed_in_force USING (order_id, sku)
UNION ALL
SELECT line.*, 'feed' FROM feed_in_force WHERE reason IS NULL
