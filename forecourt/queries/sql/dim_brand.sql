-- uses: conform_registry conform_prices
SELECT brand, {fold:brand} = 'BANDEIRA BRANCA' AS unbranded
FROM (SELECT brand FROM conform_registry UNION SELECT coalesce(brand, 'NAO INFORMADA') FROM conform_prices)
