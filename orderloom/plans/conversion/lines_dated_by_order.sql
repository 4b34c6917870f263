-- The converted foreign sales, with the order date in the place of the reference date.
-- uses: eur_lines
SELECT currency, line_total, order_ts::DATE AS fx_reference_date, eur AS at_reference
FROM eur_lines
WHERE status = 'completed' AND currency <> 'EUR' AND eur IS NOT NULL
