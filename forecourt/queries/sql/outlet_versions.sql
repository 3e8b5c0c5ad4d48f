-- uses: registry_entries
-- One row per outlet and batch.
SELECT batch_id, tax_id, min(nullif(legal_name, '')) AS legal_name, min(nullif(state, '')) AS state,
       min(nullif(municipality, '')) AS municipality, min(nullif(brand, '')) AS brand,
       max(snapshot_date) AS snapshot_date
FROM registry_entries
WHERE tax_id_valid
GROUP BY batch_id, tax_id
