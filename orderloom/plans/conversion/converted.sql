-- The rows of {lines} with their rate from {rates} and their EUR amount. DuckDB divides decimals in floating point,
-- so the quotient is taken in integers, to 16 places.
WITH matched AS (
    SELECT line.*, rate.rate_date, rate.rate_to_eur, (rate.rate_to_eur::DECIMAL(28, 6) * 1000000)::HUGEINT AS divisor
    FROM {lines} AS line
    ASOF LEFT JOIN (SELECT * FROM {rates} WHERE rate_to_eur > 0 AND currency <> 'EUR') AS rate
        ON line.currency = rate.currency AND line.fx_reference_date >= rate.rate_date
)
SELECT * EXCLUDE (divisor),
    if(
        currency = 'EUR',
        line_total::DECIMAL(38, 16),
        (((line_total * 10000)::HUGEINT * 1000000000000000000 + divisor // 2) // divisor)::DECIMAL(38, 0)
            * 0.0000000000000001
    ) AS eur
FROM matched
