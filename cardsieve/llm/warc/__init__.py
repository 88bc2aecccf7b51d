"""Web archives (WARC, ISO 28500): the record format, a Spark data source, and deduplicated page archiving."""
