-- uses: country_revenue_all
-- uses: mended_orders
-- uses: cleaned(rows=mended_orders)
-- uses: converted(lines=cleaned, rates=fx_rates)
-- uses: revenue_of(lines=converted)
SELECT coalesce(published.country, mended.country) AS country,
    published.total_revenue_eur AS published_eur,
    mended.total_revenue_eur AS mended_eur,
    (coalesce(mended_eur, 0) - coalesce(published_eur, 0))::DECIMAL(25, 2) AS change_eur,
    coalesce(published.above_threshold, false) <> coalesce(mended.above_threshold, false) AS flips_threshold
FROM country_revenue_all AS published
FULL JOIN revenue_of AS mended ON published.country IS NOT DISTINCT FROM mended.country
