-- uses: positive_balances
SELECT month_start, state, product, seller_key, company, net_litres,
       (sum(net_litres) OVER market)::DECIMAL(30, 3) AS positive_litres,
       100 * net_litres / positive_litres AS share_pct,
       (row_number() OVER (market ORDER BY net_litres DESC, seller_key))::INTEGER AS place
FROM positive_balances
WINDOW market AS (PARTITION BY month_start, state, product)
