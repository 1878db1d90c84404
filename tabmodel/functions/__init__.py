"""Column expressions shared by the operators.

Everything here builds JVM-side ``Column`` expressions, so the operators that
use them stay inside whole-stage code generation with no Python UDF.
"""

from tabmodel.functions.columns import (
    column_role,
    is_missing,
    numeric_as_double,
    quote,
    resolve_name,
)
from tabmodel.functions.scores import (
    positive_score,
    predicted_class,
    round_half_up,
    score_expr,
    try_ratio,
)
from tabmodel.functions.hashing import split_bucket

__all__ = [
    "column_role",
    "is_missing",
    "numeric_as_double",
    "positive_score",
    "predicted_class",
    "quote",
    "resolve_name",
    "round_half_up",
    "score_expr",
    "split_bucket",
    "try_ratio",
]
