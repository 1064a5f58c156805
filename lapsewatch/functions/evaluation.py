"""Helpers that control how Spark evaluates an expression without changing its value."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, get, transform, when


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return get(transform(array(value), func), 0)


def isolate_codegen(value: Column) -> Column:
    """Exclude a large expression from whole-stage code generation.

    The JVM does not JIT-compile methods over 8,000 bytes, which makes the whole stage several times
    slower. A projection that contains a lambda is compiled expression by expression instead.
    """
    return when(expr("exists(array(true), always -> always)"), value)
