"""Text corpus preprocessing for language model training.

Documents are rows with a bigint `doc_id` and a string `text`. All operators handle edge cases alike:

- Null text is treated as an empty string, and null ids sort last.
- Extra columns never affect results, regardless of name. Reports drop them; filters keep them.
- Reports have one row per input row, including duplicates. Empty input produces an empty report.
- Documents are processed whole. Task memory scales with the longest document, not corpus size.
"""
