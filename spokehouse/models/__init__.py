"""Station models: clustering, similarity search, forecasting, demand estimation and fault detection."""
