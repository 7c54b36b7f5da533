"""Operators for preparing text collections: scans, search, deduplication, classifiers, archives."""
