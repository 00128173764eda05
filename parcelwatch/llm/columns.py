"""Carrying a table's other columns past an operator, whatever they are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def set_aside(docs: DataFrame, *needed: str) -> DataFrame:
    """``needed`` columns of ``docs`` and all others in one column, ``_others``."""
    others = [F.col(_quoted(c)) for c in docs.columns if c not in needed]
    return docs.select(*needed, F.struct(*others).alias("_others") if others else F.lit(None).alias("_others"))


def original(docs: DataFrame, *needed: str) -> list[Column]:
    """The columns of ``docs``, in order, from a frame that ``set_aside`` began."""
    return [F.col(c) if c in needed else F.col(f"_others.{_quoted(c)}").alias(c) for c in docs.columns]
