-- All valid payloads as one rate table, with currencies named after their payload.
-- uses: valid_quotes
SELECT rate_date, payload_id || ' ' || currency AS currency, rate_to_eur FROM valid_quotes
