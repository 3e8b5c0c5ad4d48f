-- uses: seller_net_volume
SELECT month_start, state, product, sum(v.net_litres)::DECIMAL(30, 3) AS net_litres,
       coalesce(sum(v.net_litres) FILTER (v.net_litres > 0), 0)::DECIMAL(30, 3) AS positive_litres,
       count(*) FILTER (v.net_litres > 0) AS positive_sellers, sum(v.negative_rows)::BIGINT AS negative_rows
FROM seller_net_volume AS v
GROUP BY month_start, state, product
