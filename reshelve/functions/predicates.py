"""Search predicates as boolean columns.

Search engines use two-valued logic: a document missing a field does not match a predicate, so it
does match the negation. Only `must_not` needs to coerce null to false for this. The other
predicates are left unwrapped, which allows predicate pushdown to the file scan.
"""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def tokens(text: Column | str) -> Column:
    """Lowercase a text column and tokenize it into runs of letters, numbers and underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def term(field: Column, value: object) -> Column:
    """Check whether `field` equals `value`. Null-safe, so it is pushed down even when negated."""
    return field.eqNullSafe(value)


def match(field: Column | str, text: str) -> Column:
    """Check whether `field` shares a token with `text`, without stemming or accent folding."""
    return F.arrays_overlap(tokens(field), tokens(F.lit(text)))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def must_not(*conditions: Column) -> Column:
    """Check that none of the conditions is true, treating null as false."""
    return all_of(~condition.eqNullSafe(True) for condition in conditions)


def nested(elements: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Check whether any single non-null array element satisfies the entire predicate."""
    return F.exists(elements, lambda element: element.isNotNull() & predicate(element))
