"""Gold layer: analytics tables for dashboards and other consumers."""
