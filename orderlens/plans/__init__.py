"""Named jobs: each takes (spark, data_dir) and returns the job's result DataFrame."""
