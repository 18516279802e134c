"""Readers and writers: input tables, the message channel and versioned outputs."""
