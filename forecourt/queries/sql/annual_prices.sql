-- uses: weekly_prices
WITH years AS (
    SELECT code, state, product, year, quantile_disc(median_price, 0.5) AS annual_median,
           avg(median_price) AS mean_price, stddev_pop(median_price) AS price_stddev, avg(spread) AS mean_spread,
           count(*) AS weeks, sum(observations)::BIGINT AS observations
    FROM weekly_prices
    GROUP BY code, state, product, year
)
SELECT code, state, product, year, annual_median AS median_price, mean_price, price_stddev, mean_spread, weeks,
       observations, outlets,
       quantile_disc(annual_median, 0.5) OVER (PARTITION BY state, product, year) AS state_median,
       annual_median / state_median AS relative_price,
       outlets >= 3 AND weeks >= 4 AS enough_coverage
FROM years
JOIN (SELECT code, product, year, count(DISTINCT tax_id) AS outlets FROM eligible_prices GROUP BY ALL)
    USING (code, product, year)
