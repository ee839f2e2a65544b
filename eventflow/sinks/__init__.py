"""Writers for message topics, key-value stores, search indexes, SQL tables
and caller-supplied connections.

Every writer is idempotent or deduplicating, so a retried task or a
replayed micro-batch leaves the same target state.
"""
