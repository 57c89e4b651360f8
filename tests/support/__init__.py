"""Test data generators, brute-force reference implementations and assertion helpers."""
