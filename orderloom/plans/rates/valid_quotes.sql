-- The rates of all valid payloads.
-- uses: payload_quotes
-- uses: rate_payload_audit
SELECT payload_id, fetched_at, rate_date, currency, try_cast(rate AS DECIMAL(12, 6)) AS rate_to_eur
FROM payload_quotes
JOIN rate_payload_audit USING (payload_id)
WHERE verdict = 'ok'
