-- uses: annual_prices dim_product
WITH sales AS (
    SELECT * FROM conform_municipal_sales
    WHERE volume_valid
    QUALIFY row_number() OVER (PARTITION BY code, product, year ORDER BY source_file, volume_litres, state) = 1
)
SELECT code, product, year, coalesce(sales.state, p.state) AS state, volume_litres, median_price, relative_price,
       price_stddev, mean_spread, weeks, outlets, observations, coalesce(p.enough_coverage, false) AS enough_coverage,
       p.year IS NOT NULL AS has_price, sales.year IS NOT NULL AS has_sales,
       has_sales AND coalesce(p.enough_coverage, false) AS publishable
FROM sales FULL JOIN annual_prices AS p USING (code, product, year)
WHERE product IN (SELECT product FROM dim_product WHERE is_main)
