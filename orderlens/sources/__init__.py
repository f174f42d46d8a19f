"""Readers and writers for source tables, CSV drops, dated snapshots and partitioned tables."""
