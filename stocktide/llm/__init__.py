"""Prepare a text corpus for language model training: filtering, deduplication and tokenization.

Operators take documents with at least `doc_id` and `text` columns. Reporting operators ignore all
other columns; operators that filter or modify documents pass them through unchanged, regardless
of their names. `queries` applies each operator to the tables in a data folder.
"""
