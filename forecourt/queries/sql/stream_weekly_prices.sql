-- uses: weekly_prices
SELECT code, state, product, year, week_start, observations, outlets, median_price, mean_price, min_price, max_price
FROM weekly_prices
