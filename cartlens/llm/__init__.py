"""Operators that prepare text and vectors for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to a folder of tables. Operators read only the
columns they name, so further columns of the input never clash.
"""
