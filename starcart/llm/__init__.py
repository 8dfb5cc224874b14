"""Operators that prepare text and embeddings for training language models.

Nothing else in the library depends on this package.

Each operator reads only the columns named in its docstring. Operators that return their input rows
pass the other columns through, except that an output column overwrites an input column of the same
name. Empty input produces an empty result with the usual schema.
"""
