"""Read inputs and write outputs on any Hadoop-compatible file system."""
