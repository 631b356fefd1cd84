"""Tests for pixelloom."""
