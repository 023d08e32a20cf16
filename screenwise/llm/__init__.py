"""Preparing text collections for language-model training.

Each module holds one operation with its own general interface; ``queries``
applies them to a folder of tables.  Nothing else in the library imports
this package.
"""
