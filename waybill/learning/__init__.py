"""Machine learning models trained on message data."""
