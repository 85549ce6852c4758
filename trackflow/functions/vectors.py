"""Vector arithmetic on array columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    from_json,
    lit,
    size,
    sqrt,
    zip_with,
)

from trackflow.functions import ColumnOrName
from trackflow.functions.numeric import is_finite, safe_divide


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array from a single JSON string instead of one literal per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array's elements in double precision."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product of two vectors in double precision."""
    return array_sum(
        zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    )


def norm(vector: ColumnOrName) -> Column:
    """Compute the Euclidean (L2) norm of a vector."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def cosine(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the cosine similarity of two vectors, returning 0 if either is all zeros."""
    return safe_divide(dot(left, right), norm(left) * norm(right))


def is_valid_vector(vector: ColumnOrName, dimension: int) -> Column:
    """Check whether a vector has exactly ``dimension`` elements, all of them finite."""
    return (size(vector) == dimension) & forall(vector, is_finite)
