"""Readers for raw trip tables, monthly files, lookups and message topics."""
