"""Operators that turn documents, web pages and embeddings into training data for language models.

Each takes DataFrames and reads only the columns listed in its docstring, so extra columns never
collide with internal ones. IDs are integers. The rest of postlake does not depend on this package.
"""
