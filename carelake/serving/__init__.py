"""Serving layer over the gold tables: SQL views, reports, dashboard measures and the executive summary."""
