"""Operators that turn raw documents and web pages into training data for language models.

All operators follow these conventions. See each operator's docstring for its specific behaviour.

* Texts are processed without truncation, and null text is treated as empty. Task memory depends on
  the longest text, never on the size of the corpus.
* A word is a run of characters other than the space and U+0009 to U+000D.
* Operators that annotate rows preserve all rows, including duplicates, and all columns. An input
  column with the same name as an output column is overwritten.
* Empty input produces an empty result with the usual schema.
* Intermediate results are written under `spark.checkpoint.dir`, so jobs tolerate executor loss.

The rest of the library does not depend on this package.
"""
