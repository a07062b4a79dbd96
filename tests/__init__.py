"""Test suite for promptframe."""
