SELECT * FROM extract_files
