"""Message ingestion: decoding, type casting, validation and source data profiling."""
