"""Preparing job-posting and web text as language-model training data.

Every module holds one operator on a documents table (``doc_id``, ``text`` and
any other columns). Operators take DataFrames and column names; the functions in
``queries`` run them over a data folder.
"""
