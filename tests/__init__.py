"""Tests for the clickmill library."""
