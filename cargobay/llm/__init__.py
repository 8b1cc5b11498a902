"""Operators for preparing language-model training data.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions;
``queries`` applies them to the tables of an input folder.
"""
