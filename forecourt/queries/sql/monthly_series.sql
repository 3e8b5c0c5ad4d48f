-- uses: state_month_mart
SELECT product, state, month_start,
       (row_number() OVER (PARTITION BY product, state ORDER BY month_start))::INTEGER AS ordinal,
       round(net_litres)::DECIMAL(30, 0) AS net_litres, positive_sellers,
       ((20000 * squares // (total * total) + 1) // 2)::INTEGER AS hhi,
       (((20000 * top3 // total + 1) // 2)::INTEGER * 0.01)::DECIMAL(6, 2) AS top3_share_pct,
       mart.leader, median_price, spread, outlets, municipalities
FROM state_month_mart AS mart LEFT JOIN market_sums USING (month_start, state, product)
