"""Structured Streaming jobs. Most take a streaming DataFrame and return the running query.

No watermarks are set, because rows can arrive arbitrarily late and must never be dropped.
"""
