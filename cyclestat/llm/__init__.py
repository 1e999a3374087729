"""Preparing text corpora for language-model training: deduplication, filters, scoring, mixing, encoding.

Every operator is a DataFrame-to-DataFrame function over documents (an id and
a text) or pages, embeddings and fingerprints.  Nothing else in the library
imports this subpackage.
"""
