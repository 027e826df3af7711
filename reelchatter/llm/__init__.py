"""Prepare a text corpus for language model training: filter, scrub, encode, pack and shard.

A document table has ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as an empty string, and text of any length is processed in full;
- every input row gets its own result, including duplicates and rows with a null ``doc_id``;
- an empty input produces an empty result with the usual schema;
- extra columns never affect processing, regardless of their names. Reports drop them, and
  operators that return documents pass them through unchanged.
"""
