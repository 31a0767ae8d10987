"""Data quality checks and reconciliations. Issues are reported and never fail the job."""
