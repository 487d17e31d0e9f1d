SELECT f.file_name, f.byte_size, r.rule_id, r.table_name, r.staging_table_name,
       r.rule_id IS NOT NULL AS matched
FROM landed_files f LEFT JOIN first_rules r ON trim(f.file_name) = r.match_name
