-- uses: ingest_orders
-- uses: cleaned(rows=ingest_orders)
-- uses: load_fx_rates
-- uses: stacked_totals(lines=cleaned, rates=load_fx_rates)
SELECT * FROM stacked_totals
