"""Readers for the platform's tables and delivery files, and result writers."""
