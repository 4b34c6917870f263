-- uses: eur_lines
WITH sums AS (
    SELECT country,
        sum(if(currency <> 'EUR' AND fx_reference_date > DATE '2026-08-30', eur, 0)) AS provisional,
        sum(eur) - provisional AS settled
    FROM eur_lines
    WHERE status = 'completed' AND category IN ('Books', 'Electronics') AND eur IS NOT NULL
    GROUP BY country
), moved AS (
    SELECT *,
        (provisional::DECIMAL(38, 8) * 100000000)::HUGEINT AS scaled,
        settled + (scaled * 100 // 105)::DECIMAL(38, 0) * 0.00000001 AS low,
        settled + (scaled * 100 // 95)::DECIMAL(38, 0) * 0.00000001 AS high
    FROM sums
)
SELECT country, settled::DECIMAL(25, 2) AS settled_eur, provisional::DECIMAL(25, 2) AS provisional_eur,
    low::DECIMAL(25, 2) AS low_eur, high::DECIMAL(25, 2) AS high_eur, low <= 40000 AND high > 40000 AS undecided
FROM moved
