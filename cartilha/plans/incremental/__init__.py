"""Load streamed submissions into the silver layer by full refresh or incremental upsert."""
