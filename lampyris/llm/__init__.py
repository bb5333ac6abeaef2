"""Training-text operators: cleaning, deduplication, redaction, mixing and encoding of documents.

Every operator takes a DataFrame with the columns it names in its docstring and keeps
the other columns. Where an operator adds a column whose name the input already uses, the
added column takes its place.
"""
