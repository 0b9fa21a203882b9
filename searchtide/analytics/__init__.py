"""Analyses of the data layers and landed responses, written as DataFrame transformations."""
