-- uses: load_fx_rates
SELECT (row_number() OVER (ORDER BY rate_date))::INTEGER AS position, rate_date, currency, rate_to_eur
FROM load_fx_rates
WHERE currency = 'RON' AND (
    rate_date BETWEEN DATE '2026-08-23' AND DATE '2026-08-30'
    OR rate_date = (SELECT max(rate_date) FROM load_fx_rates WHERE currency = 'RON' AND rate_date <= DATE '2026-08-23')
)
