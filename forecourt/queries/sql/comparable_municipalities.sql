-- uses: municipal_year_mart
-- The state's median is recovered from the mart's ratio, in order to round the exact fraction.
SELECT year, state, code, municipality, product, round(volume_litres)::DECIMAL(20, 0) AS volume_litres, median_price,
       (((2000 * {units:median_price} // {units:median_price / mart.relative_price} + 1) // 2)::BIGINT * 0.001)
           ::DECIMAL(24, 3) AS relative_price,
       weeks, outlets
FROM municipal_year_mart AS mart JOIN dim_municipality USING (code, state)
WHERE publishable
