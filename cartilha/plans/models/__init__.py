"""Feature engineering, forecasting, risk scoring and clustering for municipal networks."""
