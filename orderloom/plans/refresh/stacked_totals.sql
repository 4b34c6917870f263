-- Both published totals of the clean lines {lines} at the rates {rates}.
-- uses: converted(lines={lines}, rates={rates})
-- uses: spend_of(lines=converted)
-- uses: revenue_of(lines=converted)
SELECT 'customer_spend_eur' AS table_name, customer_id AS group_key, total_spend_eur AS total_eur FROM spend_of
UNION ALL
SELECT 'country_category_revenue', country, total_revenue_eur FROM revenue_of WHERE above_threshold
