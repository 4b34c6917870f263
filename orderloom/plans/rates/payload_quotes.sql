-- Whatever the payloads quote, sound or not. A payload without days and a day without rates keep one row.
WITH documents AS (
    SELECT payload_id, fetched_at, http_status,
        CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body::JSON, NULL) END AS document
    FROM rate_payloads
), days AS (
    SELECT payload_id, fetched_at, http_status, document IS NOT NULL AS complete,
        day.id AS day_no, day.key AS day_key, if(day.type = 'OBJECT', day.value, NULL) AS quotes
    FROM documents
    LEFT JOIN json_each(if(json_type(document, '$.rates') = 'OBJECT', document -> 'rates', '{}')) AS day ON true
)
SELECT days.* EXCLUDE (quotes), json_keys(quotes) AS currencies, quote.key AS currency,
    if(regexp_full_match(day_key, '\d{4}-\d\d-\d\d') AND day_key >= '0001', try_cast(day_key AS DATE), NULL)
        AS rate_date,
    if(quote.type IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(quote.value::VARCHAR AS DECIMAL(18, 6)), NULL) AS rate
FROM days
LEFT JOIN json_each(coalesce(quotes, '{}')) AS quote ON true
