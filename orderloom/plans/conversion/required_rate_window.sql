-- uses: clean_orders
SELECT *,
    EXISTS (
        FROM fx_rates WHERE fx_rates.currency = needed.currency AND rate_to_eur > 0 AND rate_date <= start_date
    ) AS start_covered
FROM (
    SELECT currency, count(*) AS lines,
        least(min(fx_reference_date), DATE '2026-08-30') AS start_date,
        least(max(fx_reference_date), DATE '2026-08-30') AS end_date
    FROM clean_orders
    WHERE currency <> 'EUR' AND fx_reference_date IS NOT NULL
    GROUP BY currency
) AS needed
