"""Preparing text and vectors for language-model training.

Sharding, near-duplicate removal for lines, documents and vectors, quality
and toxicity scoring, tokenising, compact token storage, sequence packing
and exact vector search. Each module holds one operator; ``jobs`` runs them
over a folder of tables. Operators take the columns they work on by name and
ignore all others, so tables may carry further columns with any names.
"""
