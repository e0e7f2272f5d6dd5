"""Operators for preparing the text of language-model training sets.

Each module holds one operator as a function from DataFrame to DataFrame;
``queries`` applies them to a folder of tables.
"""
