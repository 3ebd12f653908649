"""Operators that prepare a text corpus for language model training. The rest of the library does not import them.

Document operators take a DataFrame with ``doc_id`` and ``text``. They read only their documented columns, so extra
columns with any name are allowed. Each docstring describes how nulls, duplicate rows and empty input are handled.
"""
