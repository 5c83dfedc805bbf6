"""Relational building blocks: counting, ranking, sorting, range joins and data layout."""
