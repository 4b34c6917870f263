-- uses: valid_quotes
SELECT rate_date, currency, rate_to_eur
FROM valid_quotes
QUALIFY rank() OVER (ORDER BY fetched_at DESC, payload_id DESC) = 1
