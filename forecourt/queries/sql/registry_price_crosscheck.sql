-- uses: conform_prices dim_outlet
WITH last_seen AS (
    SELECT tax_id, count(*) OVER (PARTITION BY tax_id) AS observations, obs_date AS last_date, state, brand
    FROM conform_prices
    WHERE length(tax_id) = 14
    QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY obs_date DESC, state, brand) = 1
)
SELECT tax_id, observations, last_date, s.state AS survey_state, s.brand AS survey_brand,
       r.state AS registry_state, r.brand AS registry_brand,
       CASE WHEN r.tax_id IS NULL THEN 'not_registered'
            WHEN {fold:s.state} <> {fold:r.state} THEN 'state_differs'
            WHEN {fold:s.brand} NOT IN ('', 'NAO INFORMADA', {fold:r.brand})
                 AND {fold:r.brand} NOT IN ('', 'NAO INFORMADA') THEN 'brand_differs'
            ELSE 'consistent' END AS status
FROM last_seen AS s LEFT JOIN dim_outlet AS r USING (tax_id)
