"""Tests for the hemwise library."""
