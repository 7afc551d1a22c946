"""Sources and sinks: CSV, XML, Turtle, N-Triples and versioned Parquet."""
