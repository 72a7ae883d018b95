"""Named queries, each a function of the session and of ``sf_dir``, the data folder with the source tables.

A query that writes tables also takes ``output``; without it they go to a scratch folder that lasts as
long as the application. Where a result can be stated exactly, the constant ``<QUERY>_SQL`` beside the
query states it in plain DuckDB SQL, and the tests hold the two against each other.
"""
