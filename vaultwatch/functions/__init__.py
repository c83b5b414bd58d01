"""Column expressions shared by the operators; all run inside the JVM."""

from vaultwatch.functions.exposition import escape_label_value, unescape_label_value, with_value_text
from vaultwatch.functions.status import STATUS_CLASSES, class_letters, status_class
from vaultwatch.functions.time import (
    calendar_day,
    checked_sum,
    epoch_seconds,
    format_epoch,
    ntz_literal,
    sample_value,
    utc_day,
    zero_if_null,
)

__all__ = [
    "STATUS_CLASSES",
    "calendar_day",
    "checked_sum",
    "class_letters",
    "epoch_seconds",
    "escape_label_value",
    "format_epoch",
    "ntz_literal",
    "sample_value",
    "status_class",
    "unescape_label_value",
    "utc_day",
    "with_value_text",
    "zero_if_null",
]
