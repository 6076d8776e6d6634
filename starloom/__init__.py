"""starloom: a PySpark engine for loading and summarizing a retail dimensional warehouse.

The package turns declarative table specs into distributed DataFrame jobs: CSV export and
staging, typed loads, surrogate-key assignment, dimension and transaction merges with audit
columns, key audits, a flattened location hierarchy and monthly sales facts.
"""

from starloom.specs import Column, EntitySpec, Parent
from starloom.warehouse import Warehouse

__all__ = ["Column", "EntitySpec", "Parent", "Warehouse"]
