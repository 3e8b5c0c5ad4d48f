-- uses: conform_prices
WITH unmatched AS (
    SELECT state, {key:municipality} AS name_key, count(*) AS observations
    FROM conform_prices
    WHERE code IS NULL AND name_key <> ''
    GROUP BY ALL
), official AS (
    SELECT *, {key:municipality} AS official_key FROM dim_municipality WHERE official_key <> ''
)
SELECT u.state, name_key, observations, code AS suggested_code, municipality AS suggested_name,
       levenshtein(name_key, official_key)::INTEGER AS distance
FROM unmatched AS u LEFT JOIN official AS o ON o.state = u.state AND levenshtein(name_key, official_key) <= 2
QUALIFY row_number() OVER (PARTITION BY u.state, name_key ORDER BY distance, code) = 1
