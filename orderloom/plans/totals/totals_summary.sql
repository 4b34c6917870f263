-- uses: eur_lines
-- uses: customer_spend_eur
-- uses: country_category_revenue
SELECT (SELECT count(*) FROM customer_spend_eur) AS customers,
    (SELECT count(*) - count(total_spend_eur) FROM customer_spend_eur) AS customers_without_total,
    (SELECT count(*) FROM country_category_revenue) AS countries,
    count(*) FILTER (currency <> 'EUR') AS foreign_lines,
    count(*) - count(eur) AS unconverted_lines
FROM eur_lines
