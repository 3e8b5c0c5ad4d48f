-- uses: committed_batches
SELECT lote_id FROM committed_batches ORDER BY number DESC LIMIT 1
