"""Station depletion forecasts and rebalancing plans for crews."""
