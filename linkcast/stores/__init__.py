"""Persistent tables that let jobs resume after an interruption and replay batches safely."""
