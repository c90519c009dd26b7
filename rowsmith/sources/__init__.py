"""Readers, the versioned table store, physical layouts and snapshots."""
