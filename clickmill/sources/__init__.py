"""Readers and writers: input tables, raw log files, stored tables and text outputs."""
