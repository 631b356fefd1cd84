"""Test data builders and reference implementations."""
