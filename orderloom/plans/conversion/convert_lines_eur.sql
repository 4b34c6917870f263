-- uses: eur_lines
SELECT order_id, sku, customer_id, status, currency, fx_reference_date, line_total, rate_date, rate_to_eur,
    (fx_reference_date - rate_date)::INTEGER AS rate_age_days, eur::DOUBLE AS line_total_eur
FROM eur_lines
