-- uses: state_month_prices
WITH years AS (
    SELECT year(month_start)::INTEGER AS year, state, product, count(*) AS n,
           quantile_disc(median_price, 0.5) AS middle, sum({units:spread}) AS spreads,
           sum({units:median_price}) AS medians, sum({units:median_price} * {units:median_price}) AS squares,
           sum(observations)::BIGINT AS observations, sum(outlets) AS outlets, sum(municipalities) AS municipalities
    FROM state_month_prices
    GROUP BY ALL
)
SELECT year, state, product, middle AS median_price,
       (((2 * spreads // n + 1) // 2)::BIGINT * 0.001)::DECIMAL(20, 3) AS mean_spread,
       (floor(sqrt(n * squares - medians * medians) / n + 0.5)::BIGINT * 0.001)::DECIMAL(20, 3) AS price_stddev,
       n AS months,
       ((2000 * n // 12 + 1) // 2 * 0.1)::DECIMAL(5, 1) AS months_pct,
       observations,
       (((20 * outlets // n + 1) // 2)::BIGINT * 0.1)::DECIMAL(20, 1) AS mean_outlets,
       (((20 * municipalities // n + 1) // 2)::BIGINT * 0.1)::DECIMAL(20, 1) AS mean_municipalities
FROM years
