"""Lazy DataFrame operators: cleaning, dedup, joins, metrics, checks, analytics."""
