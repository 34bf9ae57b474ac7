"""Preparing text corpora for language-model training: web archives, duplicate
removal, quality and language classifiers, similarity search, source mixing and
sequence packing.  Nothing else in the library imports this subpackage."""
