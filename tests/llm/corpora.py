"""Synthetic test corpora: generated text and edge-case rows."""

from __future__ import annotations

import random
import re
from itertools import accumulate, product

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for temporary columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "value found key_digest key_lang key_row key_length digest count counts row lane rank slots "
    "common node size bucket signal label block place part_of.it"
).split()

_SYLLABLES = "ba ke li mo nu ra se ti vo wu za fé gü ñi do pa".split()
_VOCABULARY = [
    "".join(parts) for n in (1, 2, 3, 4) for parts in product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(1, len(_VOCABULARY) + 1))
)


def generate_text(seed, n_words: int, words_per_line: int = 0) -> str:
    """Generate Zipf-distributed synthetic words, on a single line unless `words_per_line` is set."""
    words = random.Random(seed).choices(
        _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
    )
    step = words_per_line or max(n_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with rare words from the vocabulary."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(_VOCABULARY[5000:])
    return " ".join(words)


def words_of(text: str | None, lower_case: bool = True) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing ASCII letters if `lower_case` is true."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0d]+", text.encode().lower().decode() if lower_case else text
    )


def edge_case_rows() -> list[tuple]:
    """Return (id, text) rows with nulls, blanks, multibyte and very long text, ties and duplicates."""
    duplicate_text = generate_text("twice", 80, 10)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r\n"),
        (9004, "x"),
        (9005, "Ünï cöde   😀 \x00\x1c\x85 İß ΣΑΣ\r\n" * 30),
        (9006, "a" * 30_000),
        (9007, generate_text("long", 170_000, 500)),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9009, generate_text("one id", 70)),
        (9009, generate_text("two texts", 70)),
        (None, generate_text("no id", 70)),
        (None, None),
        (-(2**63) + 1, generate_text("smallest id", 60)),
    ]


def with_conflicting_columns(df):
    """Add every column in `CONFLICTING_COLUMN_NAMES`, set to the sentinel value `mine`."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def conflicting_columns_preserved(rows: list) -> bool:
    """Return whether the conflicting columns still hold the sentinel in every collected row."""
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)
