"""Structured Streaming jobs that keep tables up to date from the link feed.

Events and their duplicates can arrive arbitrarily late, so no job drops late rows. Watermarks only
bound the state size: rows older than the watermark are reconciled against stored tables.
"""
