"""Structured Streaming jobs for incoming images, labels, requests and shard files."""
