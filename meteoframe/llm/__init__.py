"""Preparing text corpora for language-model training: quality rules, near and
exact duplicate removal, benchmark decontamination, personal data, classifiers,
tokenization and packing.

Every operator takes a DataFrame with an id and a text column and ignores all
other columns, whatever their names. A null text counts as an empty one.
"""
