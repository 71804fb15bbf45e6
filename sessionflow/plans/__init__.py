"""Jobs and reports built from the operators; the report functions take (spark, data_dir)."""
