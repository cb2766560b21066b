"""Feature engineering and models for dock-out and demand prediction."""
