-- uses: conform_prices
SELECT *, year(obs_date)::INTEGER AS year, date_trunc('month', obs_date)::DATE AS month_start,
       date_trunc('week', obs_date)::DATE AS week_start
FROM conform_prices
WHERE eligible
