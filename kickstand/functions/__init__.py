"""Column expressions for timestamps, loosely typed JSON, distances and pagination cursors."""
