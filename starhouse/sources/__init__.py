"""Readers for the raw inputs and the staging layer built from them."""
