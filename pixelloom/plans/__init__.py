"""Batch jobs that compose operators, write their outputs and are safe to rerun."""
