SELECT refund.feed_id AS refund_feed_id, refund.order_id, refund.sku, refund.received_at AS refunded_at,
    sale.feed_id AS sale_feed_id,
    (epoch_us(refund.received_at) - epoch_us(sale.received_at)) // 1000000 AS delay_seconds
FROM order_feed AS refund
LEFT JOIN order_feed AS sale
    ON sale.status = 'completed' AND sale.order_id = refund.order_id AND sale.sku = refund.sku
    AND sale.received_at BETWEEN refund.received_at - INTERVAL 168 HOURS AND refund.received_at
WHERE refund.status = 'refunded' AND refund.order_id <> '' AND refund.sku <> ''
QUALIFY row_number() OVER (PARTITION BY refund.feed_id ORDER BY sale.received_at DESC, sale.feed_id DESC) = 1
