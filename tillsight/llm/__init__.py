"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- each input row produces one output row, including duplicate rows and rows with duplicate or null ids;
- null text is treated as an empty string;
- extra columns are passed through, but are overwritten by output columns of the same name;
- empty input produces an empty result with the usual output schema.

Nothing outside this package depends on it.
"""
