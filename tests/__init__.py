"""Tests for the ourives package."""
