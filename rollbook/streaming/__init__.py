"""Streaming jobs that update stored tables as extract files arrive.

Duplicates can arrive months later, and late data must never be dropped, so these jobs do not use
watermarks. They either deduplicate by tracking every key in disk-backed state, or use idempotent,
order-independent merges.
"""
