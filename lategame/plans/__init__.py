"""Stored stages, the resumable end-to-end run and incremental refreshes."""
