"""Algorithms on the undirected friendship graph."""
