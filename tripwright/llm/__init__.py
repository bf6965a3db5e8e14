"""Training data preparation for language models: archiving, filtering, deduplicating, mixing and encoding a corpus.

Unless an operator specifies otherwise, documents are rows with an integer ``doc_id`` and a ``text``, and vectors are
rows with an integer ``vec_id`` and an ``embedding``. Nothing else in the library depends on this package.
"""
