"""Reusable DataFrame operators: relational, statistical, graph and model building blocks."""
