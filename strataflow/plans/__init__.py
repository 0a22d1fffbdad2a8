"""Named jobs over the yearly person files, each a function of (spark, data_dir)."""
