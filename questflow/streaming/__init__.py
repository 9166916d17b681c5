"""Structured Streaming versions of the feature, counting, scoring and audience jobs."""
