"""Operators that prepare text for training language models: extract, score, deduplicate, clean, shard and pack.

All operators take and return DataFrames, process texts without truncation and treat null text as empty. Added
columns overwrite input columns of the same name; other columns pass through. Empty input produces an empty result
with the usual schema. Each operator's docstring describes how it handles null ids, duplicate rows and ties.
"""
