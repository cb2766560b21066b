"""Readers and decoders that parse landed files, feed responses and messages into typed rows."""
