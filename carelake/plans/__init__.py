"""Transformations that build the silver and gold tables, by full refresh or incremental load."""
