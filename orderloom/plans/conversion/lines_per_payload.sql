-- The revenue lines once for each valid payload, with foreign currencies named after that payload.
-- uses: clean_orders
-- uses: valid_quotes
SELECT payload_id, fetched_at, country, line_total, fx_reference_date,
    if(currency = 'EUR', currency, payload_id || ' ' || currency) AS currency
FROM clean_orders, (SELECT DISTINCT payload_id, fetched_at FROM valid_quotes)
WHERE status = 'completed' AND category IN ('Books', 'Electronics')
