"""Preparation of text for training language models: cleaning, scoring, de-duplication and packing."""
