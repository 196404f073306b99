"""Corpus preparation for language-model training: language identification,
duplicate removal, decontamination, filtering, token counts and packing."""
