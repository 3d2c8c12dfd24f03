"""Preparing large text corpora for language-model training: extraction,
cleaning, near-duplicate removal, decontamination and mixing."""
