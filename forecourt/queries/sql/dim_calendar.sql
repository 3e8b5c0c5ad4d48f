-- uses: conform_prices
SELECT calendar_date, year(calendar_date)::INTEGER AS year, month(calendar_date)::INTEGER AS month,
       weekofyear(calendar_date)::INTEGER AS iso_week, quarter(calendar_date)::INTEGER AS quarter,
       if(month(calendar_date) <= 6, 1, 2) AS half_year, count(obs_date) AS price_rows
FROM (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS calendar_date)
LEFT JOIN conform_prices ON obs_date = calendar_date
GROUP BY calendar_date
