"""The jobs, one package per subject area.

A job is a function of a session and the folder with the source tables, and returns its result as a DataFrame.
Everything else it takes is optional. Each package lists its jobs in ``__all__`` and states their results once more,
as DuckDB SQL, in ``sql.py``; the tests hold the two against each other.
"""
