"""Readers and writers for deliveries, the landing and bronze zones, stored tables and scratch space.

Paths may point to any file system that Spark can access.
"""
