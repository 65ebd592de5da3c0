"""Structured Streaming jobs. Each processes files as they arrive and can be stopped and restarted."""
