"""Text corpus preparation for language-model training: scanning, scoring, deduplication, packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise:

* null text is treated as empty, text is processed in full, and empty input gives empty output;
* rows with the same id and text count as one document, and each receives that document's result;
* where order matters, rows are ordered by ascending id with nulls last;
* extra columns may have any name: reports drop them, and filters pass them through unchanged.
"""
