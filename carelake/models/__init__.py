"""Predictive models on the gold layer. Features, fitting and scoring all run on Spark; no rows are collected."""
