-- uses: committed_batches
-- The committed batches that have registry rows, each with the one before it.
SELECT lote_id AS batch_id, lag(lote_id) OVER (ORDER BY number) AS previous_batch_id, number
FROM committed_batches
WHERE lote_id IN (SELECT lote_id FROM outlet_registry)
