"""Read-only reports on weather data and the status of the pipeline stages."""
