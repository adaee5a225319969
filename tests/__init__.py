"""Tests for carelake."""
