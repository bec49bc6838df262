"""Training corpus preparation: extraction, filtering, deduplication, search and token output.

Nothing else in lexishard depends on this package.
"""
