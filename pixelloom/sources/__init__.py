"""Readers and writers: input tables, shard files, models, reports and job outputs."""
