"""Text corpus preparation for language model training: scoring, deduplication, auditing and tokenisation.

Operators take a DataFrame of documents with a string column `text`. Those that compare documents also require
`doc_id`. Unless documented otherwise, every operator follows these rules:

- It returns one row per input row, including duplicates. Empty input produces empty output.
- It processes each text without truncation, and treats null text as an empty string.
- Other columns pass through unchanged, including nulls. A column with the same name as an output column is overwritten.
"""
