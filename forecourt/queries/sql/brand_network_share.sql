-- uses: conform_registry
SELECT snapshot_date, state, brand, count(DISTINCT tax_id) AS outlets,
       (sum(outlets) OVER (PARTITION BY snapshot_date, state))::BIGINT AS state_outlets,
       100 * outlets / state_outlets AS share_pct
FROM conform_registry
WHERE regexp_full_match(state, '[A-Z]{2}')
GROUP BY snapshot_date, state, brand
