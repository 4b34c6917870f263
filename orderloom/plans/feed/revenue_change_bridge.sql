-- uses: eur_lines
-- uses: merge_order_feed
-- uses: load_fx_rates
-- uses: converted(lines=merge_order_feed, rates=fx_rates)
-- uses: merged_at_new_rates
WITH amounts AS (
    SELECT country, order_id, sku, status, category, 'old' AS side, eur FROM eur_lines
    UNION ALL
    SELECT country, order_id, sku, status, category, 'new', eur FROM converted
    UNION ALL
    SELECT country, order_id, sku, status, category, 'closing', eur FROM merged_at_new_rates
), keys AS (
    SELECT country, bool_or(side = 'old') AS has_old, bool_or(side = 'new') AS has_new,
        coalesce(sum(eur) FILTER (side = 'old'), 0) AS earlier,
        coalesce(sum(eur) FILTER (side = 'new'), 0) AS later,
        coalesce(sum(eur) FILTER (side = 'closing'), 0) AS closing
    FROM amounts
    WHERE status = 'completed' AND category IN ('Books', 'Electronics')
    GROUP BY country, order_id, sku
)
SELECT country,
    sum(earlier)::DECIMAL(25, 2) AS opening_eur,
    sum(if(NOT has_old, later - earlier, 0))::DECIMAL(25, 2) AS added_eur,
    sum(if(NOT has_new, later - earlier, 0))::DECIMAL(25, 2) AS removed_eur,
    sum(if(has_old AND has_new, later - earlier, 0))::DECIMAL(25, 2) AS corrected_eur,
    sum(closing - later)::DECIMAL(25, 2) AS rate_effect_eur,
    sum(closing)::DECIMAL(25, 2) AS closing_eur
FROM keys
GROUP BY country
