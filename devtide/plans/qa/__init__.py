"""Batch processing of the question-and-answer feeds."""
