"""Operators that prepare text for training language models: cleaning, deduplication, mixing, scoring
and tokenization. Each module holds one operator and the jobs that apply it to the corpus tables."""
