-- uses: outlet_versions registry_batches
WITH later AS (
    SELECT b.batch_id, previous_batch_id, v.* EXCLUDE (batch_id)
    FROM registry_batches AS b JOIN outlet_versions AS v ON v.batch_id = b.batch_id
    WHERE previous_batch_id IS NOT NULL
), earlier AS (
    SELECT b.batch_id, previous_batch_id, v.* EXCLUDE (batch_id)
    FROM registry_batches AS b JOIN outlet_versions AS v ON v.batch_id = b.previous_batch_id
)
SELECT batch_id, tax_id, previous_batch_id,
       CASE WHEN e.tax_id IS NULL THEN 'added' WHEN l.tax_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       list_filter([
           if(e.brand IS DISTINCT FROM l.brand, 'brand', NULL),
           if(e.legal_name IS DISTINCT FROM l.legal_name, 'legal_name', NULL),
           if(e.municipality IS DISTINCT FROM l.municipality, 'municipality', NULL),
           if(e.state IS DISTINCT FROM l.state, 'state', NULL)
       ], lambda name: name IS NOT NULL AND e.tax_id = l.tax_id) AS changed_columns,
       e.brand AS old_brand, l.brand AS new_brand
FROM later AS l FULL JOIN earlier AS e USING (batch_id, previous_batch_id, tax_id)
WHERE change_kind <> 'changed' OR len(changed_columns) > 0
