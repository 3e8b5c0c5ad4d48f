-- uses: market_concentration
SELECT month_start, state, product, sellers, positive_litres, hhi, top3_share_pct, leader_key, band
FROM market_concentration JOIN market_sums USING (month_start, state, product, sellers)
