"""Reusable column expressions: calendar keys and sales / stock measures."""
