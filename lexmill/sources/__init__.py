"""Readers and writers for text formats, input tables and persisted state."""
