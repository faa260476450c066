"""Relational building blocks: containment join, key checks and quarantine,
skew-safe lookups, ordered computations and connected components."""
