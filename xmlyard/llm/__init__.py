"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator over a table of texts and the job that runs it
over a folder of tables. Nothing else in the package imports this one.
"""
