-- The clean lines at the stored rates.
-- uses: clean_orders
-- uses: converted(lines=clean_orders, rates=fx_rates)
SELECT * FROM converted
