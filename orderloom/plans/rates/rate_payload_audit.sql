-- uses: payload_quotes
SELECT payload_id,
    CASE WHEN NOT coalesce(min(http_status) BETWEEN 200 AND 299, false) THEN 'http_error'
         WHEN NOT bool_and(complete) THEN 'bad_json'
         WHEN bool_or(currencies IS NULL) THEN 'no_rates'
         WHEN bool_or(rate_date IS NULL) THEN 'bad_date'
         WHEN NOT bool_and(list_contains(currencies, 'RON')) THEN 'missing_currency'
         WHEN count(DISTINCT (rate_date, currency)) < count(*) THEN 'duplicate_key'
         WHEN bool_or(rate IS NULL OR rate <= 0 OR rate >= 1000000) THEN 'bad_rate'
         ELSE 'ok'
    END AS verdict,
    if(verdict = 'ok', count(DISTINCT day_no), NULL) AS n_days,
    if(verdict = 'ok', count(*), NULL) AS n_rates,
    if(verdict = 'ok', max(rate_date), NULL) AS last_rate_date
FROM payload_quotes
GROUP BY payload_id
