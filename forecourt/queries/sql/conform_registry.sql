-- uses: registry_entries current_batch
SELECT *, count(*) OVER (PARTITION BY row_key) > 1 AS repeated
FROM registry_entries
WHERE batch_id IN (FROM current_batch)
