"""Structured Streaming jobs: file landing folders, per-batch sinks, running state and event-time windows."""
