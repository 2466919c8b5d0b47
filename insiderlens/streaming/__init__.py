"""Structured Streaming versions of the jobs, which resume from their checkpoints."""
