"""Generic DataFrame operators, independent of the bike-share domain.

All operators assume that keys may be heavily skewed, so none collects all of a key's raw rows in a
single task. Timestamps are passed as microseconds since the epoch.
"""
