"""Structured Streaming versions of the late-game jobs over an arriving play feed."""
