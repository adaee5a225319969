"""Audits of data dropped, nulled or missed during cleaning, and of the changes made by each load."""
