-- uses: conform_prices
SELECT state, municipality, {fold:municipality} AS folded_name, code, code IS NOT NULL AS matched,
       count(*) AS observations, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM conform_prices
GROUP BY state, municipality, code
