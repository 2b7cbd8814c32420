"""Ready-made jobs, one function of (spark, data_dir) per job."""
