"""Readers of raw inputs and writers of text outputs."""
