-- uses: outlet_versions registry_batches
SELECT tax_id, legal_name, state, municipality, brand,
       arg_min(batch_id, number) OVER outlet AS first_batch_id, batch_id AS last_batch_id,
       count(*) OVER outlet AS batches_seen, number = (SELECT max(number) FROM registry_batches) AS active
FROM outlet_versions JOIN registry_batches USING (batch_id)
WINDOW outlet AS (PARTITION BY tax_id)
QUALIFY number = max(number) OVER outlet
