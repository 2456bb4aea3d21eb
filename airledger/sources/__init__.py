"""Input readers and table and document writers for any file system that Spark supports."""
