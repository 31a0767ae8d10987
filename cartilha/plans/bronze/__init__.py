"""Bronze layer: unmodified copies of the sources, partitioned by year."""
