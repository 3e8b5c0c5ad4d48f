SELECT relative_path, octet_length(content) AS size_bytes, sha256(content) AS sha256,
       count(*) OVER same AS copies, min(relative_path) OVER same AS first_path
FROM landing_files
WHERE NOT is_dir AND size_bytes > 0
WINDOW same AS (PARTITION BY content)
QUALIFY copies > 1
