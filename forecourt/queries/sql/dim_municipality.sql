-- uses: conform_municipal_sales
SELECT code, state, name AS municipality, {fold:name} AS folded_name, region
FROM (
    SELECT code, state, min(nullif(municipality, '')) AS name, min(nullif(region, '')) AS region
    FROM conform_municipal_sales
    WHERE regexp_full_match(code, '[0-9]{7}')
    GROUP BY code, state
)
