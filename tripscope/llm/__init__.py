"""Operators that prepare text for language-model training: duplicate removal, filters, scores, tokens, packing."""
