"""Table storage: plain Parquet directories on any file system that Spark can write to."""
