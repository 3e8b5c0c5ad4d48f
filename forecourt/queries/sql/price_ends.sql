-- uses: annual_price_summary
SELECT state, row_number() OVER (ORDER BY median_price DESC, state) <= 3 AS dearest,
       row_number() OVER (ORDER BY median_price, state) <= 3 AS cheapest,
       median_price, mean_spread, months, observations, mean_outlets
FROM annual_price_summary
WHERE year = 2024 AND product = 'ETANOL_HIDRATADO'
QUALIFY dearest OR cheapest
