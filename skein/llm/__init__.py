"""Operators for preparing language-model training corpora: quality, licence,
language and toxicity scoring, exact and near duplicate removal, benchmark
decontamination and source mixing.  Nothing outside this package imports it."""
