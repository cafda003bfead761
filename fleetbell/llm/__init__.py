"""Corpus preparation for language model training: filtering, deduplication, PII scrubbing, scoring and packing.

All operators take documents with ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as an empty string, and text is never truncated.
- Each row is a document. Ids may be null or duplicated, and duplicate rows produce duplicate results.
- Empty input produces empty output.
- Extra columns never affect results. Columns added by an operator overwrite existing columns of the same name.
"""
