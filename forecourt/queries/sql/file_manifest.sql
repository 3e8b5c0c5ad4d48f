SELECT relative_path, e.delivery_id, source,
       CASE WHEN is_dir IS NULL THEN 'missing' WHEN is_dir THEN 'not_a_file' WHEN content IS NULL THEN 'unavailable'
            WHEN octet_length(content) = 0 THEN 'empty' ELSE 'verified' END AS status,
       if(status IN ('verified', 'empty'), octet_length(content), NULL) AS size_bytes,
       if(status = 'verified', sha256(content), NULL) AS sha256
FROM expected_files AS e LEFT JOIN landing_files USING (relative_path)
