"""Text corpus preparation for language-model training: cleaning, deduplication, mixing, packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They use
the library's shared helpers, and nothing else in the library depends on them.
"""
