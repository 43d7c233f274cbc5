SELECT file_path, split_part(file_path, '/', -1) AS source_file_name FROM landing_files
