"""Incremental batch updates of stored tables.

Updates are idempotent: each records its processed input in the same commit as its results, so
replaying input or rerunning after an interruption never double-counts.
"""
