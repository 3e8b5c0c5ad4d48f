-- uses: municipal_year_mart
SELECT *, with_price > 0 AS any_price, publishable > 0 AS any_publishable,
       100 * with_price / nullif(with_sales, 0) AS coverage_pct
FROM (
    SELECT state, year, product, count(*) FILTER (has_sales) AS with_sales, count(*) FILTER (has_price) AS with_price,
           count(*) FILTER (publishable) AS publishable
    FROM municipal_year_mart
    GROUP BY state, year, product
)
