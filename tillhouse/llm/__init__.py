"""Text preprocessing for language model training, from crawled pages to packed token sequences.

Operators take a DataFrame of ``doc_id`` and ``text``, or of ``page_id``, ``url`` and ``html``. Shared conventions:

- Extra columns are ignored, regardless of their names.
- Null text is treated as an empty string, and long text is never truncated.
- Empty input produces an empty result with the usual schema.
- Row-wise operators return a result for every row, including duplicates and rows with a null id.
- Cross-document operators identify documents by id. Rows with a null id are dropped, and rows that share an id are
  deduplicated, keeping the lexicographically greatest text (``corpus.deduplicate_by_id``).
"""
