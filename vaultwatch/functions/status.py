"""Status letters and the dashboard classes they fall into."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Catalog job-status letters per dashboard class, case-sensitive ('F' waits, 'f' failed).
STATUS_CLASSES: dict[str, tuple[str, ...]] = {
    "completed": ("A", "T", "W"),
    "waiting": ("D", "F", "L", "M", "S", "a", "c", "d", "i", "j", "l", "m", "p", "q", "s", "t"),
    "created": ("C",),
    "failed": ("B", "E", "I", "e", "f"),
    "running": ("R",),
}


def status_class(c: Column | str = "status") -> Column:
    """Class of a one-letter status; any other text or null gives null."""
    col = F.col(c) if isinstance(c, str) else c
    expr = F.lit(None).cast("string")
    for cls, letters in reversed(list(STATUS_CLASSES.items())):
        expr = F.when(col.isin(*letters), F.lit(cls)).otherwise(expr)
    return expr


def class_letters(cls: str) -> tuple[str, ...]:
    """Letters of a class; raises for an unknown class name."""
    try:
        return STATUS_CLASSES[cls]
    except KeyError:
        raise ValueError(f"unknown status class {cls!r}; known: {sorted(STATUS_CLASSES)}") from None
