-- The objects of all loaded fetches as text columns.
-- uses: loaded_objects
SELECT source_id, fetched_at, row_no,
    item ->> 'order_id' AS order_id,
    item ->> 'customer_id' AS customer_id,
    item ->> 'customer_email' AS customer_email,
    item ->> 'order_ts' AS order_ts,
    item ->> 'status' AS status,
    item ->> 'channel' AS channel,
    item ->> 'sku' AS sku,
    item ->> 'product_name' AS product_name,
    item ->> 'category' AS category,
    item ->> 'qty' AS qty,
    item ->> 'unit_price' AS unit_price,
    item ->> 'currency' AS currency,
    item ->> 'country' AS country,
    item ->> 'fx_reference_date' AS fx_reference_date
FROM loaded_objects
