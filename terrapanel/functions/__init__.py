"""Column-level functions: keys, numbers, names, row-wise argmax, formatting."""

from terrapanel.functions.keys import clean_area_key, is_good_key, is_leaf, parent_of
from terrapanel.functions.numeric import nan_to_null, safe_div, to_number

__all__ = ["clean_area_key", "is_good_key", "is_leaf", "parent_of", "nan_to_null", "safe_div", "to_number"]
