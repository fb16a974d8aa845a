"""Replace personal data with keyed pseudonyms of the same format, in built-in functions only.

A card number becomes another valid card number and a date another date, so texts still read
naturally. The same value gets the same pseudonym in every document, however it is punctuated, and
different values never share one. No table of values is kept and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.llm.feistel import permute
from emberwind.llm.frames import bind_once, with_derived_columns
from emberwind.llm.personal_formats import (
    CREDENTIAL_BLOCK,
    ISSUER_PREFIX_CHARS,
    NUMBER_CHARS,
    PiiFormat,
    build_formats,
    build_start_pattern,
)

PII_KINDS = ("email", "credential", "iban", "card", "ssn", "ip", "date", "phone")


@dataclass(frozen=True)
class Pseudonymizer:
    """Permutes values of the given `kinds` under a `secret`.

    Only valid values change: cards and IBANs with right check digits, possible social security
    numbers and IPv4 addresses, real dates from 1900 to 2099, phone numbers, the names in e-mail
    addresses, and credentials: keys and tokens of 16 or more characters with a digit, whose first
    four stay. `day_first` reads 01/02/2020 as the first of February. As under any permutation, a
    value is its own pseudonym with a chance of one in the size of its format.

    Every reading of the text is validated, from every start and to every length. Of valid readings
    that overlap, the first is taken, and the longest of those.

    This is pseudonymisation, not anonymisation: the secret reverses it. So does its hash, which is
    part of the query plan, so guard plans and event logs like the secret.

    A null text stays null and an empty one empty, both without pseudonyms. Texts and values may
    have any length. Rows are independent, so ids may be null or repeat, and no rows give no rows.
    """

    secret: str = field(repr=False)
    kinds: tuple[str, ...] = PII_KINDS
    day_first: bool = False

    def __post_init__(self):
        if not self.secret or not self.kinds or not set(self.kinds) <= set(PII_KINDS):
            raise ValueError(f"needs a secret and some of the kinds {PII_KINDS}")

    def apply(self, docs: DataFrame) -> DataFrame:
        """The documents with the new `text` and its `pseudonyms` (`kind`, `value`), in order."""

        def outputs(pieces: Column) -> dict[str, Column]:
            replaced = F.filter(pieces, lambda piece: piece["kind"].isNotNull())
            found = F.transform(replaced, lambda piece: piece.dropFields("rest"))
            return {"text": _concat_pieces(pieces), "pseudonyms": found}

        return with_derived_columns(docs, self._pieces(backwards=False), outputs)

    def restore(self, docs: DataFrame) -> DataFrame:
        """Undo `apply` on `text`.

        The zeros before a one-digit day or month can differ. So can a card or account beside other
        digits, if its pseudonym happens to form a valid number with them.
        """
        pieces = self._pieces(backwards=True)
        return with_derived_columns(
            docs, pieces, lambda restored: {"text": _concat_pieces(restored)}
        )

    @property
    def _formats(self) -> list[PiiFormat]:
        return [
            found for found in build_formats(self.day_first) if found.kind in self.kinds
        ]

    def _pieces(self, backwards: bool) -> Column:
        """`text` cut at every possible start: the `kind` and new `value` there, and the `rest`."""
        pattern = build_start_pattern(self._formats)

        def cut(starts: Column) -> Column:
            # An empty start stands for the text before the first.
            starts = F.array_prepend(starts, "")
            aheads = F.array_prepend(
                F.regexp_extract_all("text", F.lit(pattern), 1), ""
            )
            texts = F.zip_with(
                starts, F.split("text", pattern), lambda a, b: F.concat(a, b)
            )
            readings = F.zip_with(
                starts, aheads, lambda a, b: self._longest(a, b, backwards)
            )
            pieces = F.arrays_zip(texts.alias("text"), readings.alias("reading"))
            return bind_once(pieces, _resolve_overlaps)

        starts = F.regexp_extract_all("text", F.lit(pattern), 0)
        starts = F.when(F.col("text").rlike("[0-9@]"), starts)
        return bind_once(
            starts, lambda s: F.when(F.array_size(s) > 0, cut(s)).otherwise(F.array())
        )

    def _longest(self, start: Column, ahead: Column, backwards: bool) -> Column:
        """The `kind`, new `value` and old `length` of the longest valid reading, or null."""
        text = F.when(ahead == "", start).otherwise(ahead)
        longest = F.least(F.length(ahead), F.lit(NUMBER_CHARS))
        lengths = F.sequence(longest, F.lit(0), F.lit(-1))
        lengths = F.when(ahead == "", F.array(F.length(start))).otherwise(lengths)

        def read(length: Column) -> Column:
            match = F.left(text, length)
            rest = F.substr(text, length + 1)
            shapes = (
                F.when(
                    rest.rlike(f"^{f.after}") & match.rlike(rf"^(?:{f.pattern})\z"),
                    f.kind,
                )
                for f in self._formats
            )

            def of_kind(kind: Column) -> Column:
                value = F.when(
                    kind.isNotNull(), self._in_blocks(match, kind, backwards)
                )
                return F.struct(
                    kind.alias("kind"), value.alias("value"), length.alias("length")
                )

            return bind_once(F.coalesce(*shapes), of_kind)

        return F.get(
            F.filter(F.transform(lengths, read), lambda r: r["value"].isNotNull()), 0
        )

    def _in_blocks(self, match: Column, kind: Column, backwards: bool) -> Column:
        """The pseudonym of a match, or null if it is not valid."""

        def replace(block: Column, number: Column) -> Column:
            # Only the first block opens with an issuer's mark, so the others borrow one.
            mark = F.when(number > 0, "-" * ISSUER_PREFIX_CHARS).otherwise("")
            new = bind_once(
                F.concat(mark, block), lambda old: self._replace(old, kind, backwards)
            )
            return F.coalesce(
                F.substr(new, F.length(mark) + 1), F.when(number > 0, block)
            )

        blocks = F.regexp_extract_all(match, F.lit(CREDENTIAL_BLOCK), 0)
        blocks = F.when(kind == "credential", blocks).otherwise(F.array(match))
        joined = F.array_join(F.transform(blocks, replace), "")
        return bind_once(joined, lambda value: F.when(value != "", value))

    def _replace(self, match: Column, kind: Column, backwards: bool) -> Column:
        def by_kind(of_format: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *(F.when(kind == f.kind, of_format(f)) for f in self._formats)
            )

        def with_places(places: Column) -> Column:
            def checks_out(found: PiiFormat) -> Column:
                if not found.check_digits:
                    return F.lit(True)
                return found.write(match, places["number"]) == match

            moves = F.forall(places, lambda p: p.isNotNull()) & (
                F.array_max(places["size"]) > 1
            )
            numbers = permute(places, self.secret, kind, backwards)
            value = bind_once(
                numbers, lambda new: by_kind(lambda found: found.write(match, new))
            )
            return F.when(F.when(moves, by_kind(checks_out)), value)

        return bind_once(by_kind(lambda found: found.places(match)), with_places)


def _resolve_overlaps(pieces: Column) -> Column:
    """Take the reading of each piece of text, unless a reading taken before reaches into it."""

    def carry_on(covered: Column, piece: Column) -> Column:
        reach = F.element_at(covered, -1)
        reach = F.when(reach > 0, reach).otherwise(piece["reading"]["length"])
        return F.concat(
            covered, F.array(F.greatest(reach - F.length(piece["text"]), F.lit(0)))
        )

    def settle(piece: Column, covered: Column) -> Column:
        taken = F.when(covered == 0, piece["reading"])
        rest = F.substr(piece["text"], F.coalesce(taken["length"], covered) + 1).alias(
            "rest"
        )
        return F.struct(
            taken["kind"].alias("kind"), taken["value"].alias("value"), rest
        )

    return F.zip_with(pieces, F.aggregate(pieces, F.array(F.lit(0)), carry_on), settle)


def _concat_pieces(pieces: Column) -> Column:
    texts = F.transform(
        pieces, lambda piece: F.concat_ws("", piece["value"], piece["rest"])
    )
    return F.when(F.size(pieces) > 0, F.array_join(texts, "")).otherwise(F.col("text"))
