"""Column expressions shared by the operators; all run inside the JVM."""

from cargobay.functions.columns import (
    base_name,
    epoch_period_start,
    glob_to_regex,
    is_identifier,
    json_value,
    lenient_int,
    once,
    ts_lit,
    strip_quotes,
    strip_space,
)

__all__ = [
    "base_name",
    "epoch_period_start",
    "glob_to_regex",
    "is_identifier",
    "json_value",
    "lenient_int",
    "once",
    "ts_lit",
    "strip_quotes",
    "strip_space",
]
