"""Change detection and health monitoring for the live station feeds."""
