-- uses: load_fx_rates
SELECT rate_date, currency, coalesce(fetched.rate_to_eur, kept.rate_to_eur) AS rate_to_eur,
    CASE WHEN fetched.rate_to_eur = kept.rate_to_eur THEN 'unchanged'
         WHEN fetched.rate_to_eur <> kept.rate_to_eur THEN 'updated'
         WHEN fetched.rate_to_eur IS NULL THEN 'kept'
         ELSE 'inserted'
    END AS action
FROM fx_rates AS kept
FULL JOIN load_fx_rates AS fetched USING (rate_date, currency)
