"""Readers for sheets and uploads, and writers for tables and reports."""
