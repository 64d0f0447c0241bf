"""Readers for the raw tables, directories of text files and relational databases."""
