"""Readers for request sheets and master data, and writers for reports and stored tables."""
