-- uses: brand_network_share
SELECT snapshot_date, state,
       (row_number() OVER (PARTITION BY snapshot_date, state ORDER BY outlets DESC, brand))::INTEGER AS place,
       brand, outlets, ((20000 * outlets // state_outlets + 1) // 2 * 0.01)::DECIMAL(6, 2) AS share_pct
FROM brand_network_share
QUALIFY place <= 10
