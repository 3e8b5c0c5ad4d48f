-- uses: survey_coverage
SELECT *, ((20000 * with_price // nullif(with_sales, 0) + 1) // 2 * 0.01)::DECIMAL(20, 2) AS coverage_pct
FROM (
    SELECT year, product, sum(with_sales)::BIGINT AS with_sales, sum(with_price)::BIGINT AS with_price,
           sum(publishable)::BIGINT AS publishable
    FROM survey_coverage
    GROUP BY ALL
)
