"""Preparation of text for training language models: filtering, deduplication, mixing, scoring and encoding.

Every operator takes a DataFrame with a ``text`` column (and ``doc_id``,
``source`` or labels where it needs them), reads whole texts and ignores other
columns.  Null texts count as empty.
"""
