"""Preparing text corpora for language-model training.

Each module is one operator over a table of documents (or web pages): Zstandard
WARC archives, near-duplicate groups, a quality model, licence notices,
benchmark decontamination, token-id files, shuffled shards, SentencePiece
encoding, toxicity and quality rules.  ``hashing`` and ``components`` hold what
several of them share.  The order in which a corpus passes through them is in
``corpus_pipeline.py`` at the top of the repository.
"""
