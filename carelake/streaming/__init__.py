"""Structured Streaming jobs that keep tables up to date between refreshes.

None of them uses a watermark, because corrections can arrive years late and must still be applied.
"""
