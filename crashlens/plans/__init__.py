"""The crash reports and the jobs that read, compute and write them."""
