"""Operators for preparing language-model training text: language ID, near
duplicates, decontamination, mixing, sharding, token files, quality rules,
token counts, secret scans and repeated-passage removal."""
