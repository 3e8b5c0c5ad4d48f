-- uses: outlet_versions current_batch
SELECT * EXCLUDE (batch_id) FROM outlet_versions WHERE batch_id IN (FROM current_batch)
