-- uses: current_batch
WITH ledger AS (
    SELECT lote_id, count(DISTINCT tabela) AS ledger_tables, max(data_ingestao) AS loaded FROM load_log GROUP BY ALL
), kept AS (
    SELECT lote_id, count(*) AS stored_rows, count(DISTINCT arquivo_origem) AS source_files,
           max(data_ingestao) AS loaded
    FROM outlet_registry GROUP BY ALL
)
SELECT lote_id AS batch_id,
       ledger.loaded IS NOT NULL AS is_committed,
       lote_id IN (FROM current_batch) AS is_current,
       coalesce(ledger_tables, 0) AS ledger_tables,
       coalesce(ledger.loaded, kept.loaded)::DATE AS load_date,
       coalesce(stored_rows, 0) AS stored_rows,
       coalesce(source_files, 0) AS source_files
FROM ledger FULL JOIN kept USING (lote_id)
