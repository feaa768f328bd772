"""LLM training data preparation: deduplication, filtering, mixing, formatting and tokenisation.

Nothing else in the library depends on this subpackage. Its README lists the operators and how they scale.
"""
