"""Text operators for preparing language-model training data.

Every operator takes DataFrames and returns a DataFrame; ``queries`` binds each
to the tables ``documents``, ``labels``, ``pages`` and ``benchmark`` with its
production parameters.
"""
