"""Render conversations for training after applying a minimum-cost repair to their role sequences.

Only turn roles and lengths are sent to Python, in batches; text is concatenated in the JVM.
A conversation too long for one row is split at exchange boundaries into self-contained chats.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from emberwind.llm.frames import join_lookup, stored_steps
from emberwind.llm.ranking import with_rank
from emberwind.llm.role_repair import (
    END,
    ROLES,
    START,
    Lattice,
    Transition,
    TransitionTable,
    RepairCosts,
)
from emberwind.storage.scratch import materialize

# Common aliases for the four canonical roles.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "function": "tool",
}
_LABELS = (*ROLES, None)
_TURN_SORT_COLUMNS = ("turn", "label", "text")
_PLAN_SCHEMA = (
    "markup array<string>, roles array<string>, "
    "assistant_spans array<struct<start: bigint, end: bigint>>, "
    "n_turns bigint, n_merged bigint, n_relabelled bigint, n_inserted bigint, cost bigint"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The markup around a turn, ChatML by default. `markers` in text are escaped with a space."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    merged_by: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def escape(self, text: Column) -> Column:
        """Escape template markers so that the text cannot open or close a turn."""
        for marker in self.markers:
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render turns (`conv_id`, `turn`, `role`, `text`) as one row per `conv_id` and `part`.

    Each row is a complete, valid chat. It contains the `text`, its `roles`, the `assistant_spans`
    to train on (character offsets, including the closing marker and excluding empty turns), the
    counts of turns read, merged, relabelled and inserted, and the minimized repair `cost`.

    A conversation with up to `turns_per_part` distinct turns yields only part 0. A longer one is
    split once per block of that many turns: before the block's last user turn that follows an
    assistant turn, or otherwise at the end of the block. A part therefore has fewer than
    `2 * turns_per_part` turns, regardless of how they are numbered.

    Turns are sorted by number, nulls last, with ties broken by role and text. Duplicate rows are
    dropped. Roles are trimmed and matched case-insensitively; null or unknown roles are inferred.
    Null text is treated as empty, and text is never truncated. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    normalized = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias("turn"),
        _role_label_index().alias("label"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    long_convs = materialize(
        normalized.groupBy("conv_id").count().where(F.col("count") > turns_per_part)
    )
    parts = normalized.withColumn("part", F.lit(0))
    if not long_convs.isEmpty():
        parts, match_col = join_lookup(parts, long_convs, conv_id=F.col("conv_id"))
        split_df = _split_long_conversations(
            parts.where(F.isnotnull(match_col)).select(*normalized.columns),
            turns_per_part,
        )
        parts = parts.where(F.isnull(match_col)).drop(match_col).unionByName(split_df)

    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_SORT_COLUMNS))).alias(
        "turns"
    )
    lengths = F.transform("texts", lambda text: F.length(text))
    segments = F.zip_with(
        "plan.markup", "texts", lambda markup, text: F.concat_ws("", markup, text)
    )
    return (
        parts.groupBy("conv_id", "part")
        .agg(sorted_turns)
        .withColumn(
            "texts", F.transform("turns.text", lambda text: template.escape(text))
        )
        .withColumn(
            "plan", _plan_conversation(F.col("turns.label"), lengths, template, costs)
        )
        .select("conv_id", "part", F.array_join(segments, "").alias("text"), "plan.*")
        .drop("markup")
    )


def _role_label_index() -> Column:
    name_to_role = {**dict(zip(ROLES, ROLES)), **ROLE_ALIASES}
    name_to_index = F.map_from_arrays(
        F.lit(list(name_to_role)), F.lit([*map(ROLES.index, name_to_role.values())])
    )
    role_name = F.lower(F.btrim(F.col("role").cast("string"), F.lit(" \t\r\n")))
    return F.coalesce(
        F.try_element_at(name_to_index, role_name), F.lit(_LABELS.index(None))
    )


def _split_long_conversations(turns: DataFrame, block_size: int) -> DataFrame:
    """Deduplicate turns and assign each a `part`, without loading a whole conversation in one task."""
    with stored_steps(turns.sparkSession) as checkpoint:
        ranked = with_rank(
            checkpoint(turns.distinct()),
            ["conv_id", *_TURN_SORT_COLUMNS],
            "rank",
            checkpoint,
        )
        min_ranks = checkpoint(
            ranked.groupBy("conv_id").agg(F.min("rank").alias("first"))
        )
        ranked, match_col = join_lookup(ranked, min_ranks, conv_id=F.col("conv_id"))
        position = F.col("place")
        block_index = F.col("stretch")
        window = Window.partitionBy("conv_id", "stretch")
        follows_assistant = F.lag("label").over(window.orderBy("place")) == ROLES.index(
            "assistant"
        )
        starts_exchange = follows_assistant & (F.col("label") == ROLES.index("user"))
        block_end = (block_index + 1) * block_size
        split_at = F.when(
            F.max(position).over(window) == block_end,
            F.nvl(F.max("opening").over(window), block_end),
        )
        return materialize(
            ranked.withColumn("place", F.col("rank") - F.col(match_col)["first"])
            .withColumn("stretch", F.expr(f"greatest(place - 1, 0) div {block_size}"))
            .withColumn("opening", F.when(starts_exchange, position))
            .withColumn(
                "part",
                F.when(position >= split_at, block_index + 1)
                .otherwise(block_index)
                .cast("int"),
            )
            .select(*turns.columns, "part")
        )


def _plan_conversation(
    labels: Column, lengths: Column, template: ChatTemplate, costs: RepairCosts
) -> Column:
    """Build a chat's `_PLAN_SCHEMA` struct. Repairs are cached by role sequence within a batch."""
    moves = {label: costs.moves(label) for label in (*_LABELS, END)}
    arrow_type = to_arrow_type(StructType.fromDDL(_PLAN_SCHEMA))

    def plan_batch(labels: pa.Array, lengths: pa.Array) -> pa.Array:
        repair = lru_cache(maxsize=None)(partial(_min_cost_path, moves))
        chats = zip(map(tuple, labels.to_pylist()), lengths.to_pylist())
        return pa.array(
            [_build_layout(repair(roles), sizes, template) for roles, sizes in chats],
            arrow_type,
        )

    return F.arrow_udf(plan_batch, _PLAN_SCHEMA)(labels, lengths)


def _min_cost_path(
    moves: Mapping[str | None, TransitionTable], labels: tuple
) -> list[tuple[Transition, str]]:
    return Lattice(
        START, [*(moves[_LABELS[label]] for label in labels), moves[END]]
    ).path_to(END)


def _build_layout(
    path: list[tuple[Transition, str]], lengths: list[int], template: ChatTemplate
) -> dict:
    """Compute the markup before each text and after the last, and the resulting assistant spans."""
    markups, roles, spans, offset = [], [], [], 0
    for (transition, state), length in zip(path, [*lengths, 0]):
        is_merge = transition.action == "merge"
        markup = template.merged_by if is_merge else ""
        for role in () if is_merge else (*transition.inserted, state):
            markup += template.closing if roles else ""
            if role != END:
                markup += template.opening.format(role=role)
                roles.append(role)
        markups.append(markup)
        start, offset = offset + len(markup), offset + len(markup) + length
        if state == "assistant":
            start, _, text_length = spans.pop() if is_merge else (start, None, 0)
            spans.append(
                (start, offset + len(template.closing.rstrip()), text_length + length)
            )
    action_counts = Counter(transition.action for transition, _ in path)
    return {
        "markup": markups,
        "roles": roles,
        "assistant_spans": [
            (start, end) for start, end, text_length in spans if text_length
        ],
        "n_turns": len(lengths),
        "n_merged": action_counts["merge"],
        "n_relabelled": action_counts["relabel"],
        "n_inserted": sum(len(transition.inserted) for transition, _ in path),
        "cost": sum(transition.cost for transition, _ in path),
    }
