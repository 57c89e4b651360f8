"""Iterative graph algorithms for link prediction beyond common neighbours."""
