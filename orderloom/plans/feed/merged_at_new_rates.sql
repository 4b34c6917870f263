-- The rows of merge_order_feed converted at the rows of load_fx_rates, for a statement that uses both.
-- uses: converted(lines=merge_order_feed, rates=load_fx_rates)
SELECT * FROM converted
