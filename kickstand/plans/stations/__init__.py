"""The versioned station dimension, paginated lookups and network reports."""
