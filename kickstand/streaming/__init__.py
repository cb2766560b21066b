"""Structured Streaming jobs that turn polls into messages and messages into tables.

Reports can arrive weeks late and must still be processed, so their consumers have no watermark, and
a state store would grow without bound. State is kept in the warehouse tables instead: each
micro-batch reads only the data relevant to its own keys and time range.
"""
