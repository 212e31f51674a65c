"""Conversations as rows of ordered turns, and fixed-width keys that order them by shared beginnings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_BYTES = 16


def turn_id(role: Column, text: Column) -> Column:
    """32 hex digits that stand for a turn; the length keeps role and text apart."""
    return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))


def with_turn_ids(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``id``; a null role or text is empty."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), turn_id(role, text).alias("id"))


def key_of(ids: Column) -> Column:
    """The ids of a conversation's turns in order, as one binary key.

    Conversations that begin alike are neighbours in the order of their keys.
    """
    return F.unhex(F.array_join(ids, ""))
