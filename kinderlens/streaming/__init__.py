"""Incremental processing of the activity log as it arrives."""

__all__ = []
