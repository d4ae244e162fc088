"""Lexicon extraction from a corpus: spelling variants and collocations."""
