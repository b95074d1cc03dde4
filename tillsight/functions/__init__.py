"""Row-level expressions. All of them run in the JVM and work unchanged on streaming DataFrames."""
