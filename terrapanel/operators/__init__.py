"""Reusable DataFrame operators: ranking, statistics, cleaning, reshaping, joins."""
