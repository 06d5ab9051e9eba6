"""Preparation of text for language-model training: de-duplication, filtering, packing, counting and scoring.

Nothing else in the library imports this package.  Operators take DataFrames
and return DataFrames; the thin ``run_*`` functions at the end of each module
apply one operator to the ``documents`` (or ``pages``) table of a folder.
"""
