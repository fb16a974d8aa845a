"""A keyed permutation of mixed-radix numbers, implemented with built-in Spark functions.

A value is an array of positions, each holding a number within its own range. The even and odd
positions form the two halves of a Feistel network (Black and Rogaway, 2002): each round shifts one
half, modulo its ranges, by a keyed hash of the other. Every position stays in its range, so the
permutation is format-preserving, and running the rounds in reverse inverts it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberwind.llm.frames import bind_once

ROUNDS = 10


def place(number: Column, *ranges: tuple[int, int]) -> Column:
    """Build a position permuted within the inclusive range containing `number`; null if none does."""
    candidates = (
        F.when(
            number.between(low, high),
            _position_struct(number, F.lit(low), F.lit(high - low + 1)),
        )
        for low, high in ranges
    )
    return F.coalesce(*candidates)


def fixed_position(number: Column) -> Column:
    """Build a position that keeps its value but still affects how the others are permuted."""
    return _position_struct(number, number, F.lit(1))


def permute(
    positions: Column, secret: str, tweak: Column, inverse: bool = False
) -> Column:
    """Apply the permutation keyed by `secret` and `tweak`, and return the number at each position."""
    key = F.lit(hashlib.sha256(secret.encode()).hexdigest())
    rounds = list(reversed(range(ROUNDS)) if inverse else range(ROUNDS))

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_active(index: Column) -> Column:
            return index % 2 == round_index % 2

        def shift_position(digest: Column, position: Column, index: Column) -> Column:
            shift = F.pmod(F.xxhash64(digest, index), position["size"]) * (
                -1 if inverse else 1
            )
            shifted = position["low"] + F.pmod(
                position["number"] - position["low"] + shift, position["size"]
            )
            return F.when(
                is_active(index),
                _position_struct(shifted, position["low"], position["size"]),
            ).otherwise(position)

        def mask_active(position: Column, index: Column) -> Column:
            return (
                F.when(is_active(index), position["low"])
                .otherwise(position["number"])
                .cast("string")
            )

        message = F.concat_ws(
            "|", tweak, round_index.cast("string"), F.transform(state, mask_active)
        )
        digest = F.sha2(F.concat(key, message, key), 256)
        return bind_once(
            digest, lambda d: F.transform(state, lambda p, i: shift_position(d, p, i))
        )

    return F.aggregate(F.lit(rounds), positions, apply_round)["number"]


def _position_struct(number: Column, low: Column, size: Column) -> Column:
    fields = {"number": number, "low": low, "size": size}
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))
