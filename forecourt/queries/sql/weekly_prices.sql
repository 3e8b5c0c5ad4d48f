-- uses: eligible_prices
SELECT code, state, product, year, week_start, weekofyear(week_start)::INTEGER AS iso_week,
       count(*) AS observations, count(DISTINCT tax_id) AS outlets,
       list(price ORDER BY price)[(observations + 1) // 2] AS median_price,
       avg(price) AS mean_price,
       list(price ORDER BY price)[(observations + 9) // 10] AS p10_price,
       list(price ORDER BY price)[(9 * observations + 9) // 10] AS p90_price,
       min(price) AS min_price, max(price) AS max_price, stddev_pop(price) AS price_stddev,
       (p90_price - p10_price)::DECIMAL(20, 3) AS spread, (max_price - min_price)::DECIMAL(20, 3) AS price_range
FROM eligible_prices
GROUP BY code, state, product, year, week_start
