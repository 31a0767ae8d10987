"""The silver layer: typed, deduplicated and integrated tables."""
