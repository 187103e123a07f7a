"""Typed views of the raw inputs: wide area extracts, survey profiles, urban codes, parent sheets, files."""
