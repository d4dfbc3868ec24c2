"""Readers and writers for landing zones, tables, snapshots and sequence stores."""
