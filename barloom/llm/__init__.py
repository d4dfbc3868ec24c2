"""Text preparation for language model training: cleaning, deduplication, scoring, formatting and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. They share these conventions:

- NULL text is treated as an empty string, and empty input produces empty output.
- ``doc_id`` may be duplicated or NULL. Every input row produces its own output row. Rows with the
  same id and text are treated as one document, NULL ids sort last, and texts that share an id are
  ordered by their hash.
- Text is never truncated. A text of up to 1 GB is processed whole, and its task may need tens of
  times that size in memory, mostly outside the JVM.
- Extra columns never affect an operator, regardless of their names. Columns added by an operator
  overwrite input columns with the same names.

The rest of the library does not import this package.
"""
