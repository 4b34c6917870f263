-- uses: valid_quotes
SELECT rate_date, currency, (row_number() OVER history)::INTEGER AS version, rate_to_eur,
    fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
FROM (
    SELECT * FROM valid_quotes
    QUALIFY rate_to_eur IS DISTINCT FROM
        lag(rate_to_eur) OVER (PARTITION BY rate_date, currency ORDER BY fetched_at, payload_id)
)
WINDOW history AS (PARTITION BY rate_date, currency ORDER BY fetched_at, payload_id)
