-- The raw registry. The brand date is optional, and reads as null where the table lacks it.
SELECT * FROM outlet_registry
UNION ALL BY NAME
SELECT NULL::VARCHAR AS datavinculacao WHERE false
