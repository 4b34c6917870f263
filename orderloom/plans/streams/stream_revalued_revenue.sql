-- uses: live_lines
-- uses: load_fx_rates
-- uses: converted(lines=live_lines, rates=load_fx_rates)
-- uses: revenue_of(lines=converted)
SELECT * FROM revenue_of
