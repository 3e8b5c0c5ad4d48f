-- uses: conform_prices
WITH chosen AS (
    SELECT *, date_trunc('month', obs_date)::DATE AS month_start,
           row_number() OVER (PARTITION BY row_key ORDER BY NOT price_valid, source_file, price, code, state) = 1
               AND price_valid AND code IS NOT NULL AND product <> 'NAO_MAPEADO' AS valid_first
    FROM conform_prices
)
SELECT month_start, state, product,
       count(*) FILTER (eligible) AS default_observations,
       (list(price ORDER BY price) FILTER (eligible))[(default_observations + 1) // 2] AS default_median,
       avg(price) FILTER (eligible) AS default_mean,
       count(*) FILTER (valid_first) AS valid_first_observations,
       (list(price ORDER BY price) FILTER (valid_first))[(valid_first_observations + 1) // 2] AS valid_first_median,
       avg(price) FILTER (valid_first) AS valid_first_mean,
       valid_first_observations - default_observations AS recovered
FROM chosen
WHERE is_main AND (eligible OR valid_first)
GROUP BY month_start, state, product
