"""Tokenize texts and build training sequences from the token ids."""
