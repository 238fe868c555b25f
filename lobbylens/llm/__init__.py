"""Jobs that turn a raw text corpus into training data, and vector search.

Each module holds one operator on DataFrames; ``queries`` applies the operators
to the tables of a folder.  Documents are rows of (doc_id, text, ...); a doc_id
names one document.
"""
