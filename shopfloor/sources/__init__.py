"""Readers and writers for the store's tables, exports and landed API pages."""
