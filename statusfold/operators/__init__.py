"""Reusable DataFrame operators: ordered folds, skew handling, joins, hierarchy, positions, dictionaries."""
