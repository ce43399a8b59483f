"""Preparing text corpora for language-model training: cleaning, duplicate
removal, mixing, tokenization and scoring of document tables."""
