-- uses: eligible_prices
SELECT row_key, code, product, tax_id, obs_date, price,
       quantile_disc(price, 0.25) OVER peers AS p25_price, quantile_disc(price, 0.75) OVER peers AS p75_price,
       (p25_price - 1.5 * (p75_price - p25_price))::DECIMAL(24, 4) AS lower_fence,
       (p75_price + 1.5 * (p75_price - p25_price))::DECIMAL(24, 4) AS upper_fence,
       price < lower_fence OR price > upper_fence AS is_outlier
FROM eligible_prices
WINDOW peers AS (PARTITION BY code, product, year)
