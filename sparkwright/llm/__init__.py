"""Preparing text corpora for training language models: selection, cleaning, search and counting."""
