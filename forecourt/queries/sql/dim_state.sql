-- uses: conform_prices conform_seller_volumes
SELECT state, (SELECT min(region) FROM dim_municipality AS m WHERE m.state = seen.state) AS region
FROM (
    SELECT state FROM dim_municipality
    UNION SELECT state FROM conform_prices
    UNION SELECT state FROM conform_seller_volumes WHERE month_start IS NOT NULL
) AS seen
WHERE regexp_full_match(state, '[A-Z]{2}')
