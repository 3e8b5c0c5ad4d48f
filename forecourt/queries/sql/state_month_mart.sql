-- uses: market_totals state_month_prices market_concentration
SELECT month_start, state, product, net_litres, positive_litres, positive_sellers, negative_rows,
       median_price, mean_price, p10_price, p90_price, spread, observations, outlets, municipalities,
       hhi, top3_share_pct, leader, leader_share_pct, band,
       median_price IS NOT NULL AS has_price, net_litres IS NOT NULL AS has_volume
FROM (FROM market_totals FULL JOIN state_month_prices USING (month_start, state, product))
LEFT JOIN market_concentration USING (month_start, state, product)
