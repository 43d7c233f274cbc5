-- uses: bronze_feeds
SELECT source_file_path, source_file_name FROM bronze_feeds
