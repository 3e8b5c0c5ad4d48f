-- uses: eligible_prices
SELECT month_start, state, product, count(*) AS observations, count(DISTINCT tax_id) AS outlets,
       count(DISTINCT code) AS municipalities,
       list(price ORDER BY price)[(observations + 1) // 2] AS median_price,
       avg(price) AS mean_price,
       list(price ORDER BY price)[(observations + 9) // 10] AS p10_price,
       list(price ORDER BY price)[(9 * observations + 9) // 10] AS p90_price,
       (p90_price - p10_price)::DECIMAL(20, 3) AS spread
FROM eligible_prices
WHERE is_main
GROUP BY month_start, state, product
