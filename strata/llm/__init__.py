"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames. Task-side Python
works on Arrow batches; what it keeps in memory is bounded by a parameter,
never by the size of the corpus.
"""
