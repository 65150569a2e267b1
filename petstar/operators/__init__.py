"""Composite DataFrame operators: dense surrogate keys, skew-aware lookups and connected components."""

from petstar.operators.components import component_roots
from petstar.operators.joins import lookup_join
from petstar.operators.keys import with_dense_key

__all__ = ["component_roots", "lookup_join", "with_dense_key"]
