-- uses: convert_lines_eur
SELECT currency,
    CASE WHEN currency = 'EUR' THEN 'base'
         WHEN currency IS NULL THEN 'no_currency'
         WHEN fx_reference_date IS NULL THEN 'no_date'
         WHEN rate_to_eur IS NULL THEN 'no_rate'
         WHEN rate_age_days = 0 THEN 'same_day'
         WHEN fx_reference_date > DATE '2026-08-30' THEN 'future'
         ELSE 'carried'
    END AS match_kind,
    count(*) AS lines,
    sum(line_total)::DECIMAL(30, 4) AS amount,
    max(rate_age_days) AS max_age_days
FROM convert_lines_eur
GROUP BY ALL
