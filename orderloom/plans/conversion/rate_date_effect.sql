-- uses: lines_dated_by_order
-- uses: converted(lines=lines_dated_by_order, rates=fx_rates)
SELECT date_trunc('month', fx_reference_date)::DATE AS month, currency,
    count(*) AS lines,
    sum(at_reference)::DECIMAL(25, 2) AS at_reference_eur,
    sum(eur)::DECIMAL(25, 2) AS at_order_eur,
    sum(at_reference - eur)::DECIMAL(25, 2) AS effect_eur
FROM converted
WHERE eur IS NOT NULL
GROUP BY ALL
