"""Readmission, cost, diagnosis, utilization, patient and provider analytics on the silver and gold layers."""
