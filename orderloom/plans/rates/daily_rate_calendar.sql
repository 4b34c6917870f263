WITH usable AS (
    SELECT * FROM fx_rates WHERE rate_to_eur > 0
), days AS (
    SELECT currency, unnest(generate_series(min(rate_date), DATE '2026-09-03', INTERVAL 1 DAY))::DATE AS day
    FROM usable
    GROUP BY currency
)
SELECT days.currency, day, rate_date, rate_to_eur, (day - rate_date)::INTEGER AS age_days
FROM days
ASOF JOIN usable ON days.currency = usable.currency AND day >= rate_date
