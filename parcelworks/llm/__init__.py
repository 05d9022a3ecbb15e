"""Text and embedding operators for preparing language-model training data.

Each module holds one operator; ``queries`` applies them to a folder of
tables. Nothing else in the library imports this package.
"""
