"""XML text from nested columns, in a fixed layout: no declaration, no white space between
elements, every element written out, empty ones as ``<name></name>``."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

Content = Union[str, Column, Mapping[str, "Content"]]
ESCAPED = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def escape(value: Column) -> Column:
    """The text with ``&``, ``<`` and ``>`` escaped; null becomes empty."""
    value = F.coalesce(value.cast("string"), F.lit(""))
    for character, entity in ESCAPED.items():
        value = F.replace(value, F.lit(character), F.lit(entity))
    return value


def _pieces(content: Content) -> list[str | Column]:
    if isinstance(content, Mapping):
        return [p for name, inner in content.items() for p in (f"<{name}>", *_pieces(inner), f"</{name.split(' ')[0]}>")]
    if isinstance(content, Column):
        return [escape(content)]
    for character, entity in ESCAPED.items():
        content = content.replace(character, entity)
    return [content]


def xml_text(elements: Mapping[str, Content]) -> Column:
    """One text column for nested elements: a name (attributes may follow it, already escaped)
    maps to text, a column or further elements. Fixed text between columns is joined first, so
    the expression has one part per column."""
    parts: list[str | Column] = []
    for piece in _pieces(elements):
        if parts and isinstance(piece, str) and isinstance(parts[-1], str):
            parts[-1] += piece
        else:
            parts.append(piece)
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
