-- The ledger's batches, numbered from the oldest.
SELECT lote_id, row_number() OVER (ORDER BY max(data_ingestao), lote_id) AS number
FROM load_log
GROUP BY lote_id
