"""Profile, parse and load downloaded CSV lists of first names.

Each list is published at a `source_path` and may be downloaded several times. Each download is one
row containing the whole file, so work is parallelised per file rather than per source.
"""
