"""Catalog tables written by jobs: plain tables and tables with atomic commits."""
