-- uses: eur_lines
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY currency ORDER BY rate_date) AS place FROM fx_rates WHERE rate_to_eur > 0
), judged AS (
    SELECT own.currency, own.rate_date, own.rate_to_eur,
        median(other.rate_to_eur::DECIMAL(13, 7))::DECIMAL(13, 7) AS usual_rate
    FROM numbered AS own
    JOIN numbered AS other ON own.currency = other.currency AND abs(own.place - other.place) BETWEEN 1 AND 3
    GROUP BY ALL
    HAVING count(*) >= 3
), exposed AS (
    SELECT judged.*, count(line.currency) AS lines, coalesce(sum(eur), 0) AS revenue,
        -- DuckDB divides decimals in floating point, so the quotient is taken in integers, to 12 places.
        coalesce(
            sum((line_total * 10000)::HUGEINT * 1000000000000000 // (usual_rate::DECIMAL(28, 7) * 10000000)::HUGEINT), 0
        )::DECIMAL(38, 0) * 0.000000000001 AS at_usual
    FROM judged
    LEFT JOIN eur_lines AS line
        ON line.currency = judged.currency AND line.rate_date = judged.rate_date AND status = 'completed'
    WHERE abs(judged.rate_to_eur - usual_rate) > 0.01 * usual_rate
    GROUP BY ALL
)
SELECT currency, rate_date, rate_to_eur, usual_rate, rate_to_eur / usual_rate - 1 AS deviation, lines,
    revenue::DECIMAL(25, 2) AS revenue_eur,
    at_usual::DECIMAL(25, 2) AS at_usual_eur,
    (revenue - at_usual)::DECIMAL(25, 2) AS excess_eur
FROM exposed
