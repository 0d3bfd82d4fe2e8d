"""Models trained on weather data. Fitted models are stored as regular tables."""
