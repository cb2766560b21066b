"""Entry points that orchestrate the trip, weather and demand steps."""
