-- uses: typed(rows=order_feed)
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_rows,
    count(reason) AS rejected_rows,
    count(unit_price) - count(typed_price) AS unreadable_prices,
    count(*) - count(line.customer_id) AS missing_customers,
    rejected_rows >= 3 AND 5 * rejected_rows > n_rows AS alert
FROM typed
GROUP BY hour_start
