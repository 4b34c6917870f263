-- uses: clean_orders
-- uses: load_fx_rates
-- uses: stacked_totals(lines=clean_orders, rates=load_fx_rates)
SELECT * FROM stacked_totals
