"""Pipelines that transform raw market feeds into validated tables and replay tables."""
