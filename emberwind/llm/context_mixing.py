"""Score texts with a logistic context-mixing model, as used in compression (Mahoney, 2005).

A text is modeled as its bytes plus an end marker, and each byte as eight binary decisions. For
each decision:

1. Six predictors (context orders one to five, and the current word) look up how often their exact
   context was followed by a zero and by a one.
2. A mixer computes a weighted sum of their logits. A gate selects the weights from the bit position
   and the observation counts of the longest contexts.
3. An adaptive probability map, indexed by the preceding bits of the byte, corrects the mixer output.

Predictions depend on only six bytes, so identical six-byte events are aggregated and processed
once. Events are hash-partitioned into shards by the last three bytes of their context, so each
shard has complete counts for its long contexts. Two-byte context counts are joined to the shards
that need them, and only shorter ones are broadcast. The mixer and map are trained online in each
shard, and the resulting parameters are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from emberwind.llm.arrays import (
    columns_to_numpy,
    to_list_array,
    mix64,
    counts_to_offsets,
    run_starts,
    to_struct_array,
)
from emberwind.llm.frames import unique_column_name, join_lookup, stored_steps
from emberwind.llm.memory import set_default_arrow_batch_size
from emberwind.llm.sharded_sums import sum_values
from emberwind.llm.texts import (
    TextBatch,
    is_whitespace,
    apply_text_kernel,
    to_utf8_bytes,
    slice_texts_by_size,
)
from emberwind.operators.joins import broadcast_limit
from emberwind.session import get_parallelism
from emberwind.storage.scratch import materialize

ORDER = 5
NUM_PREDICTORS = ORDER + 1
EVENTS_PER_SHARD = 250_000
# This byte never occurs in UTF-8. It terminates a text and pads the context of its first bytes.
_END_MARKER = b"\xff"
_SLICE_BYTES = 8 << 20
_EVENT_BATCH_SIZE = 2048
_BYTES_PER_COST = 16
_PRIOR_COUNT = np.float32(0.2)
_NUM_LEVELS = 8
_NUM_GATES = 8 * _NUM_LEVELS * _NUM_LEVELS
_NUM_KNOTS = 25
_MAX_LOGIT = 11.999
_STEPS_PER_SHARD = 128
# Damping that keeps parameters near their initial values, and the curvature retained per step.
_PRIOR_CURVATURE = 100.0
_DECAY_RATE = 0.98
_MAX_STEP_SIZE = 0.1
_NUM_WEIGHTS = NUM_PREDICTORS * _NUM_GATES
_NUM_PARAMETERS = _NUM_WEIGHTS + 256 * _NUM_KNOTS
# Row kinds: one for each `EventCounts` table, plus one that tags the events to score.
_EVENT, _ENDING, _PAIR, _WANTED = range(4)

KeyCounts = Sequence[np.ndarray]


@dataclass(frozen=True)
class EventCounts:
    """Materialized training `events`, their row count, and their three-byte suffixes (`endings`).

    Both tables grow with the corpus and stay distributed. Only `pairs` is broadcast: byte bigram
    counts, split by whether the bigram follows whitespace. That is at most 131,072 counts, or 2 MiB.
    """

    events: DataFrame
    n_events: int
    endings: DataFrame
    pairs: Broadcast


@dataclass(frozen=True)
class ContextMixer:
    """A trained model. It stores exact counts for every context, so it grows with the corpus.

    Null text is treated as empty and costs only its end marker. Duplicate rows each count in
    training and are each scored, and long texts are never truncated. A model trained on empty input
    assigns eight bits to every byte, and scoring empty input returns no rows.
    """

    counts: EventCounts
    parameters: np.ndarray
    lower_case: bool

    @classmethod
    def fit(cls, docs: DataFrame, *, lower_case: bool = True) -> ContextMixer:
        """Train on every byte of the documents. `lower_case` lowercases ASCII letters only."""
        spark = docs.sparkSession
        with stored_steps(spark):
            events = materialize(_count_events(docs, lower_case))
            suffixes = materialize(
                _sum_event_counts(events, F.col("event").bitwiseAND(0xFFFFFF))
            )
            pairs = columns_to_numpy(
                _sum_event_counts(suffixes, _suffix_to_pair_key()).toArrow(),
                "event",
                "times",
            )
            pairs = spark.sparkContext.broadcast(pairs)
            counts = EventCounts(events, events.count(), suffixes, pairs)
            return cls(counts, _train(counts), lower_case)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the documents with the columns from `score_columns` added."""
        return self.with_bits(docs).withColumns(
            score_columns(F.col("bits"), F.octet_length("text"))
        )

    def with_bits(self, docs: DataFrame) -> DataFrame:
        """Add a `bits` column with the encoding cost of `text`, which is independent of other rows.

        Each distinct event is scored once, in its shard. The costs of the most frequent events are
        broadcast, up to the broadcast limit, and the rest are resolved with a sharded lookup.
        """
        row_col = unique_column_name(docs, "row")
        lookup_col = unique_column_name(docs, "common")
        with stored_steps(docs.sparkSession) as store:
            costs = store(self._costs(store(_count_events(docs, self.lower_case))))
            bucket = F.floor(F.log2("times")).alias("level")
            capacity, min_bucket = broadcast_limit(docs) // _BYTES_PER_COST, 64
            for bucket_id, n_events in sorted(
                costs.groupBy(bucket).count().collect(), reverse=True
            ):
                capacity -= n_events
                min_bucket = bucket_id if capacity >= 0 else min_bucket

            lookup = _lookup_event_costs(
                costs.filter(bucket >= min_bucket), self.lower_case
            )
            if capacity >= 0:
                return docs.withColumn("bits", lookup["bits"])
            scored = docs.withColumn(lookup_col, lookup)
            scored = materialize(
                scored.withColumn(row_col, F.monotonically_increasing_id())
            )
            misses = scored.select(
                F.col(row_col).alias("row"), F.col(lookup_col)["others"].alias("keys")
            )
            rare_costs = costs.filter(bucket < min_bucket)
            rare_costs = rare_costs.selectExpr("event AS key", "bits AS value", "times")
            rare_totals = materialize(sum_values(misses, rare_costs, EVENTS_PER_SHARD))
        scored = scored.withColumn(lookup_col, F.col(lookup_col)["bits"])
        joined, rare_col = join_lookup(scored, rare_totals, row=F.col(row_col))
        bits = F.col(lookup_col) + F.zeroifnull(F.col(rare_col)["total"])
        return joined.withColumn("bits", bits).drop(row_col, lookup_col, rare_col)

    def _costs(self, query_events: DataFrame) -> DataFrame:
        """Return the event counts with the cost per occurrence in `bits`."""
        pairs = self.counts.pairs
        parameters = self.parameters

        def score_shard(shard: pa.Table) -> pa.Table:
            train_events, suffixes, (events, times) = _split_by_kind(
                shard, _EVENT, _ENDING, _WANTED
            )
            network = _MixerNetwork(
                _BitCounts(train_events, suffixes, pairs.value), parameters
            )
            chunks = np.array_split(events, len(events) // _EVENT_BATCH_SIZE + 1)
            bits = np.concatenate([network.bits(chunk) for chunk in chunks])
            return pa.table({"event": events, "times": times, "bits": bits})

        combined = _with_kind(self.counts.events, _EVENT).unionByName(
            _with_kind(query_events, _WANTED)
        )
        shards = _group_by_shard(
            combined,
            max(self.counts.n_events, query_events.count()),
            self.counts.endings,
        )
        return shards.applyInArrow(
            score_shard, "event bigint, times bigint, bits double"
        )


def score_columns(bits: Column, n_bytes: Column) -> dict[str, Column]:
    """Build the `bits`, `bits_per_byte` and `log10_probability` columns, counting the end marker."""
    return {
        "bits": bits,
        "bits_per_byte": bits / (F.zeroifnull(n_bytes) + 1),
        "log10_probability": -bits * math.log10(2),
    }


def _extract_events(
    batch: pa.Array, lower_case: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's distinct events, their counts, and the text index of each occurrence.

    An event is a byte and its five preceding bytes, packed into 48 bits. The text index is packed
    into the remaining 16 bits, so a plain sort groups the occurrences.
    """
    padded = pa.concat_arrays([pa.array([b""], batch.type), batch])
    texts = TextBatch.of(padded, _END_MARKER * ORDER, lower_case)
    sizes = np.diff(texts.offsets[1:])
    keys = texts.numbers(">u8")[:-ORDER].astype("<u8")
    text_ids = keys.view("<u2")[::4]
    text_ids[:] = np.repeat(np.arange(len(batch), dtype=np.uint16), sizes)
    # Only the first end marker after a text is an event. The rest are sorted last and dropped.
    padding = (np.cumsum(sizes)[:, None] - np.arange(1, ORDER)).ravel()
    keys[padding] = np.iinfo(np.uint64).max
    keys.sort()
    keys = keys[: -len(padding)]
    text_ids = text_ids[: len(keys)].copy()
    keys >>= 16
    starts = run_starts(keys)
    return keys[starts].view(np.int64), np.diff(starts, append=len(keys)), text_ids


def _count_events(docs: DataFrame, lower_case: bool) -> DataFrame:
    """Return each distinct `event` in the documents with its occurrence count in `times`."""

    def count_batch_events(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts_by_size(batch["text"], _SLICE_BYTES):
                events, times, _ = _extract_events(batch["text"][row_slice], lower_case)
                yield pa.record_batch({"event": events, "times": times})

    set_default_arrow_batch_size()
    texts = docs.select(to_utf8_bytes().alias("text"))
    return _sum_event_counts(
        texts.mapInArrow(count_batch_events, "event bigint, times bigint"),
        F.col("event"),
    )


def _sum_event_counts(events: DataFrame, group_key: Column) -> DataFrame:
    return events.groupBy(group_key.alias("event")).agg(F.sum("times").alias("times"))


def _with_kind(events: DataFrame, kind: int) -> DataFrame:
    return events.withColumn("kind", F.lit(kind))


def _suffix_to_pair_key() -> Column:
    """Normalize a suffix's first byte to a space if it is whitespace, and to zero otherwise."""
    after_space = F.shiftright("event", 16).isin(*b" \t\n\v\f\r")
    return F.col("event").bitwiseAND(0xFFFF) + F.when(
        after_space, ord(" ") << 16
    ).otherwise(0)


def _group_by_shard(
    events: DataFrame, n_events: int, suffixes: DataFrame
) -> GroupedData:
    """Group events into shards of roughly constant size, co-locating those sharing a long context.

    Each shard also receives the suffix counts for its two-byte contexts. Such a context has at most
    256 suffixes and appears in fewer shards than that, so the join has no hot keys.
    """
    n_shards = n_events // EVENTS_PER_SHARD + 1
    last_two = F.shiftright("event", 8).bitwiseAND(0xFFFF)
    # A two-byte word is the same context after any whitespace, so clamp those bytes (<= 0x20) to 0x20.
    third_last = F.greatest(F.shiftright("event", 24).bitwiseAND(0xFF), F.lit(ord(" ")))
    events = events.withColumn(
        "shard", F.pmod(F.xxhash64(last_two, third_last), F.lit(n_shards))
    )
    contexts = events.select("shard", last_two.alias("context")).distinct()
    replicated = _with_kind(suffixes, _ENDING).join(
        contexts.hint("merge"), last_two == F.col("context")
    )
    n_partitions = max(n_shards, get_parallelism(events.sparkSession))
    return (
        events.unionByName(replicated.drop("context"))
        .repartition(n_partitions, "shard")
        .groupBy("shard")
    )


def _split_by_kind(shard: pa.Table, *requested_kinds: int) -> list[KeyCounts]:
    """Return a shard's sorted events and their counts for each requested kind."""
    events, times, kinds = columns_to_numpy(
        shard.sort_by("event"), "event", "times", "kind"
    )
    return [(events[kinds == kind], times[kinds == kind]) for kind in requested_kinds]


def _lookup_event_costs(costs: DataFrame, lower_case: bool) -> Column:
    """Sum the `bits` of a text's events found in `costs`, and list unmatched events in `others`."""
    table = costs.select("event", "bits").toArrow().sort_by("event")
    event_keys, event_costs = columns_to_numpy(table, "event", "bits")
    # Append a sentinel larger than any event to keep binary search results in bounds.
    table = np.append(event_keys, np.iinfo(np.int64).max), np.append(event_costs, 0)
    broadcast_table = costs.sparkSession.sparkContext.broadcast(table)

    def sum_bits(texts: pa.Array) -> pa.Array:
        known_events, bits = broadcast_table.value
        events, times, text_ids = _extract_events(texts, lower_case)
        indices = np.searchsorted(known_events, events)
        is_hit = known_events[indices] == events
        totals = np.bincount(
            text_ids, np.repeat(bits[indices] * is_hit, times), len(texts)
        )
        misses = np.repeat(events[~is_hit], times[~is_hit])
        text_ids = text_ids[np.repeat(~is_hit, times)]
        order = np.argsort(text_ids, kind="stable")
        return to_struct_array(
            bits=totals,
            others=to_list_array(misses[order], text_ids[order], len(texts)),
        )

    return_schema = "bits double, others array<bigint>"
    return apply_text_kernel(lambda: sum_bits, return_schema, slice_bytes=_SLICE_BYTES)


def _keys(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed (context, byte) key and its count table for each predictor and event.

    Each key uses the smallest table that determines its context. Keys are collision-free.
    """
    symbols, history = events & 0xFF, events >> 8
    lengths = np.empty((NUM_PREDICTORS, len(events)), np.int64)
    lengths[:ORDER], lengths[ORDER] = np.arange(1, ORDER + 1)[:, None], ORDER
    for order in reversed(range(ORDER)):
        lengths[ORDER, is_whitespace((history >> 8 * order).astype(np.uint8))] = order
    is_word = (np.arange(NUM_PREDICTORS) == ORDER)[:, None]
    contexts = (2 * lengths + is_word) << 8 * ORDER | history & ((1 << 8 * lengths) - 1)
    tables = np.select([lengths < 2, lengths + is_word == 2], [_PAIR, _ENDING], _EVENT)
    return contexts << 8 | symbols, tables


def _decisions(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte's preceding bits and the target bit for each bit position and event."""
    symbols = events & 0xFF
    bit_position = np.arange(8)[:, None]
    return (symbols | 0x100) >> (8 - bit_position), (symbols >> (7 - bit_position)) & 1


class _BitCounts:
    """Exact bit counts for one shard, built from its events, its suffixes and the global pairs.

    Once keys are sorted, bytes with the same context and bit prefix are contiguous, so their count
    is a difference of prefix sums.
    """

    def __init__(self, events: KeyCounts, suffixes: KeyCounts, pairs: KeyCounts):
        keys, counts = [], []
        for kind, (source, times) in {
            _EVENT: events,
            _ENDING: suffixes,
            _PAIR: pairs,
        }.items():
            source_keys, tables = _keys(source)
            keys.append(source_keys[tables == kind])
            counts.append(np.broadcast_to(times, source_keys.shape)[tables == kind])
        keys = np.concatenate(keys)
        counts = np.concatenate(counts)
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        self._keys = keys[order[starts]]
        self._totals = counts_to_offsets(counts[order])[np.append(starts, len(keys))]

    def seen(self, events: np.ndarray) -> np.ndarray:
        """Count the zeros and ones that followed each context, by predictor, bit and event."""
        keys, inverse = np.unique(_keys(events)[0].ravel(), return_inverse=True)
        low = self._below(keys & ~0xFF)
        high = self._below((keys | 0xFF) + 1)
        bit_counts = np.empty((8, len(keys), 2), np.float32)
        for position in range(8):
            mask = 0x80 >> position
            middle = self._below(keys & -mask | mask)
            bit_counts[position, :, 0], bit_counts[position, :, 1] = (
                middle - low,
                high - middle,
            )
            low = np.where(keys & mask, middle, low)
            high = np.where(keys & mask, high, middle)
        return bit_counts.take(inverse.reshape(NUM_PREDICTORS, -1), axis=1).swapaxes(
            0, 1
        )

    def _below(self, keys: np.ndarray) -> np.ndarray:
        return self._totals[np.searchsorted(self._keys, keys)]


def _train(counts: EventCounts) -> np.ndarray:
    """Run one online pass per shard and return the usage-weighted average of the parameters."""
    pairs = counts.pairs

    def train_shard(shard: pa.Table) -> pa.Table:
        (events, times), suffixes = _split_by_kind(shard, _EVENT, _ENDING)
        learner = _OnlineNewtonLearner(
            _BitCounts((events, times), suffixes, pairs.value)
        )
        # Put events with the same context in the same mini-batch so their errors can cancel out.
        steps = mix64(events >> 8) % _STEPS_PER_SHARD
        for step in np.unique(steps):
            learner.learn(events[steps == step], times[steps == step])
        used_indices = np.flatnonzero(learner.use)
        columns = [
            used_indices,
            learner.parameters[used_indices],
            learner.use[used_indices],
        ]
        return pa.table(columns, ["index", "value", "use"])

    averaged = (
        _group_by_shard(
            _with_kind(counts.events, _EVENT), counts.n_events, counts.endings
        )
        .applyInArrow(train_shard, "index bigint, value float, use double")
        .groupBy("index")
        .agg((F.sum(F.col("value") * F.col("use")) / F.sum("use")).alias("value"))
    )
    parameters = _initial_parameters()
    indices, values = columns_to_numpy(averaged.toArrow(), "index", "value")
    parameters[indices] = values
    return parameters


def _initial_parameters() -> np.ndarray:
    return np.where(
        np.arange(_NUM_PARAMETERS) < _NUM_WEIGHTS, 1 / NUM_PREDICTORS, 0
    ).astype(np.float32)


class _MixerNetwork:
    """A gated mixer and adaptive probability map on top of a table of bit counts."""

    def __init__(self, counts: _BitCounts, parameters: np.ndarray):
        self.parameters = parameters
        self._counts = counts
        self._weights = parameters[:_NUM_WEIGHTS].reshape(NUM_PREDICTORS, _NUM_GATES)
        self._map = parameters[_NUM_WEIGHTS:]

    def bits(self, events: np.ndarray) -> np.ndarray:
        """Return the encoding cost of each event's byte, in bits."""
        prefixes, bits = _decisions(events)
        _, _, mixed = self._mix(self._counts.seen(events))
        _, _, refined = self._refine(mixed, prefixes)
        costs = np.log1p(np.exp(np.where(bits, -refined, refined)))
        return costs.sum(axis=0, dtype=np.float64) / math.log(2)

    def _mix(self, bit_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the predictor logits, gate indices and mixed logits from zero and one counts."""
        zeros = bit_counts[..., 0]
        ones = bit_counts[..., 1]
        inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        top_orders = slice(ORDER - 2, ORDER)
        levels = np.minimum(
            np.ceil(np.log(zeros[top_orders] + ones[top_orders] + 1)), _NUM_LEVELS - 1
        )
        gates = (levels[0] * _NUM_LEVELS + levels[1]).astype(np.int64) * 8 + np.arange(
            8
        )[:, None]
        mixed = (self._weights.take(gates, axis=1) * inputs).sum(axis=0)
        return inputs, gates, np.clip(mixed, -_MAX_LOGIT, _MAX_LOGIT)

    def _refine(
        self, mixed: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lower knots, the upper knots' interpolation weights, and the final logits."""
        lower = np.floor(mixed)
        knots = prefixes * _NUM_KNOTS + lower.astype(np.int64) + _NUM_KNOTS // 2
        fraction = mixed - lower
        correction = (
            self._map.take(knots) * (1 - fraction)
            + self._map.take(knots + 1) * fraction
        )
        return knots, fraction, mixed + correction


class _OnlineNewtonLearner(_MixerNetwork):
    """A network trained with online Newton steps that tracks per-parameter usage in `use`."""

    def __init__(self, counts: _BitCounts):
        super().__init__(counts, _initial_parameters())
        self.use = np.zeros(_NUM_PARAMETERS)
        self._gate_curvature = np.zeros((_NUM_GATES, NUM_PREDICTORS, NUM_PREDICTORS))
        self._knot_curvature = np.zeros(len(self._map))

    def learn(self, events: np.ndarray, times: np.ndarray) -> None:
        """Update the mixer and map from the prediction error on a mini-batch of events.

        Each event's own occurrence is subtracted from the counts first (leave-one-out). Otherwise
        the mixer would overfit to contexts seen only in that event.
        """
        prefixes, bits = _decisions(events)
        own_counts = np.eye(2, dtype=np.float32)[bits]
        inputs, gates, mixed = self._mix(self._counts.seen(events) - own_counts)
        knots, fraction, refined = self._refine(mixed, prefixes)

        def sum_by_gate(values: np.ndarray) -> np.ndarray:
            return np.bincount(gates.ravel(), (values * times).ravel(), _NUM_GATES)

        def sum_by_knot(values: np.ndarray) -> np.ndarray:
            weighted = np.stack([1 - fraction, fraction]) * (values * times)
            return np.bincount(
                np.stack([knots, knots + 1]).ravel(), weighted.ravel(), len(self._map)
            )

        error, variance = _error_and_variance(mixed, bits)
        gradient = np.array([sum_by_gate(error * x) for x in inputs]).T
        hessian = np.array(
            [[sum_by_gate(variance * x * y) for x in inputs] for y in inputs]
        ).T
        self._gate_curvature = _DECAY_RATE * self._gate_curvature + hessian
        curvature = self._gate_curvature + _PRIOR_CURVATURE * np.eye(NUM_PREDICTORS)
        step = np.linalg.solve(curvature, gradient[..., None])[..., 0].T
        self._weights += step / np.maximum(np.abs(step).max(axis=0) / _MAX_STEP_SIZE, 1)

        error, variance = _error_and_variance(refined, bits)
        self._knot_curvature = _DECAY_RATE * self._knot_curvature + sum_by_knot(
            variance
        )
        step = sum_by_knot(error) / (self._knot_curvature + _PRIOR_CURVATURE)
        self._map += np.clip(step, -_MAX_STEP_SIZE, _MAX_STEP_SIZE)

        ones = np.ones(bits.shape)
        self.use += np.concatenate(
            [np.tile(sum_by_gate(ones), NUM_PREDICTORS), sum_by_knot(ones)]
        )


def _error_and_variance(
    logits: np.ndarray, bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probability = 1 / (1 + np.exp(-logits))
    return bits - probability, probability * (1 - probability)
