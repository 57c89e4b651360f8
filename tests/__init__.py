"""Tests for the linkcast package."""
