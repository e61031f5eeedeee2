"""Readers for raw ledgers and writers for results and intermediate tables."""
