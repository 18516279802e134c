"""Running statistics over clip-view events, computed with Spark batch and streaming jobs."""

__version__ = "0.1.0"
