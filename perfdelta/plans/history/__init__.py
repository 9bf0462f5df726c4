"""Ingest repository history into the catalog: commits, file paths and commit-file links."""

__all__ = []
