"""Batch jobs that take an input and persist their result to an output location."""
