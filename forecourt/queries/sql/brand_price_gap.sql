-- uses: eligible_prices
SELECT month_start, state, product,
       count(*) FILTER (folded <> 'BANDEIRA BRANCA') AS branded_observations,
       count(*) FILTER (folded = 'BANDEIRA BRANCA') AS unbranded_observations,
       quantile_disc(price, 0.5) FILTER (folded <> 'BANDEIRA BRANCA') AS branded_median,
       quantile_disc(price, 0.5) FILTER (folded = 'BANDEIRA BRANCA') AS unbranded_median,
       (branded_median - unbranded_median)::DECIMAL(20, 3) AS gap
FROM (SELECT *, {fold:brand} AS folded FROM eligible_prices)
WHERE is_main AND folded NOT IN ('', 'NAO INFORMADA')
GROUP BY month_start, state, product
