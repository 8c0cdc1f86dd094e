"""Count tokens without materializing them, using a compiled transducer vectorized over the chunks of a batch.

Each chunk defines a state map: a function from the transducer's entry state to its exit state and the number
of tokens emitted. Map composition is associative, so a parallel prefix scan yields the state and the count
after every chunk without processing the chunks sequentially.

A map does not need one entry per state. Whitespace after a word synchronizes all states, so only the chunk's
head (the prefix up to that synchronization point) depends on the entry state. A map stores the head's range,
plus the exit state and token count of the remaining body.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewgauge.errors import ConfigError
from crewgauge.llm.batches import (
    split_batches,
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    ranges,
)
from crewgauge.llm.corpus import document_id, document_text, map_batches
from crewgauge.llm.transducer import (
    END_SYMBOL,
    START_STATE,
    Transducer,
    check_compilable,
)

# The head spans symbols [start, head_stop). If a map has no body, its "exit" is _OPEN.
_STATE_MAP_DTYPE = np.dtype(
    [(name, np.int64) for name in ("start", "head_stop", "exit", "count")]
)
_OPEN = -1

_SLICE_BYTES = 1 << 20
_MAY_BE_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])

# Below this many active lanes, a vectorized step is slower than processing each lane sequentially.
_MIN_LANES = 8


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``running_tokens`` for each row.

    ``n_tokens`` matches the ``tokenizers`` library for a byte-level BPE file. No special tokens are added, and
    each one already in the text counts as one token. ``running_tokens`` holds the cumulative number of finalized
    tokens after every ``chunk_chars`` code points, ending with the total; use it to find where a text exceeds
    a token budget.

    Null and empty texts have zero tokens. Rows are processed independently, so duplicates and null ids are
    preserved. Other columns are ignored, and no shuffle is required.
    """
    if chunk_chars < 1:
        raise ConfigError("A chunk must hold at least one character.")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    check_compilable(json.loads(definition))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _get_transducer(definition)
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            transducer.trim()
            running_counts = compute_running_counts(
                transducer, batch["text"].to_pylist(), chunk_chars
            )
            yield batch.drop_columns("text").append_column(
                "running_tokens", running_counts
            )

    texts_df = docs.select(document_id(), document_text()).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    counts_df = map_batches(
        texts_df,
        count_partition,
        "doc_id long, n_bytes long, running_tokens array<long>",
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        F.element_at("running_tokens", -1).alias("n_tokens"),
        "running_tokens",
    )


def compute_running_counts(
    transducer: Transducer, texts: list[str], chunk_chars: int
) -> pa.Array:
    """Return each text's cumulative token count at the end of each chunk."""
    symbols = np.frombuffer(
        (END_SYMBOL.join(texts) + END_SYMBOL).encode("utf-32-le", "surrogatepass"),
        "<u4",
    )
    text_offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + 1)
    chunk_counts = -(-np.diff(text_offsets) // chunk_chars)
    chunk_offsets = lengths_to_offsets(chunk_counts)
    text_indices = offsets_to_row_indices(chunk_offsets)
    starts = text_offsets[text_indices] + chunk_chars * ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )

    maps = _build_chunk_state_maps(transducer, symbols, starts, chunk_offsets[:-1])
    _prefix_scan(transducer, symbols, maps)
    tokens_before_text = np.concatenate([[0], maps["count"]])[chunk_offsets[:-1]]
    return to_list_array(
        maps["count"] - tokens_before_text[text_indices], chunk_offsets
    )


@lru_cache(maxsize=1)
def _get_transducer(definition: str) -> Transducer:
    return Transducer(definition)


def _build_chunk_state_maps(
    transducer: Transducer,
    symbols: np.ndarray,
    starts: np.ndarray,
    first_chunks: np.ndarray,
) -> np.ndarray:
    """Build each chunk's state map. ``first_chunks`` indexes the chunks that begin a text, in ``START_STATE``."""
    stops = np.append(starts[1:], len(symbols))
    space_offsets = np.flatnonzero((symbols == ord(" ")) | (symbols == ord("\n")))
    sync_points = np.append(
        space_offsets[~_MAY_BE_SPACE.take(symbols[space_offsets - 1], mode="clip")],
        len(symbols),
    )
    body_starts = np.minimum(sync_points[np.searchsorted(sync_points, starts)], stops)
    # The whitespace both ends the head, where it closes a pre-token, and starts the body, where it emits nothing.
    head_stops = np.minimum(body_starts + 1, stops)
    body_starts[first_chunks] = head_stops[first_chunks] = starts[first_chunks]

    maps = np.empty(len(starts), _STATE_MAP_DTYPE)
    maps["start"], maps["head_stop"] = starts, head_stops
    maps["exit"], maps["count"] = _run(
        transducer, symbols, np.full(len(starts), START_STATE), body_starts, stops
    )
    maps["exit"][body_starts == stops] = _OPEN
    return maps


def _prefix_scan(transducer: Transducer, symbols: np.ndarray, maps: np.ndarray) -> None:
    """Run an inclusive prefix scan in place: compose adjacent pairs, recurse on them, then fill in the even indices."""
    if len(maps) > 1:
        maps[1::2] = _compose_state_maps(transducer, symbols, maps[:-1:2], maps[1::2])
        _prefix_scan(transducer, symbols, maps[1::2])
        maps[2::2] = _compose_state_maps(transducer, symbols, maps[1:-1:2], maps[2::2])


def _compose_state_maps(
    transducer: Transducer, symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compose the state maps of adjacent text spans. If the left map has no body, the heads are concatenated."""
    composed = right.copy()
    composed["start"] = left["start"]
    has_exit = left["exit"] != _OPEN
    left, right = left[has_exit], right[has_exit]
    states, counts = _run(
        transducer, symbols, left["exit"], right["start"], right["head_stop"]
    )
    left["exit"] = np.where(right["exit"] == _OPEN, states, right["exit"])
    left["count"] += counts + right["count"]
    composed[has_exit] = left
    return composed


def _run(
    transducer: Transducer,
    symbols: np.ndarray,
    entry_states: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Process symbol ranges in lockstep and return their exit states and counts. Lanes are sorted longest first."""
    order = np.argsort(starts - stops)
    states = entry_states[order]
    starts = starts[order]
    stops = stops[order]
    counts = np.zeros(len(order), np.int64)
    negated_lengths, position = starts - stops, 0
    while (n_active := np.searchsorted(negated_lengths, -position)) >= _MIN_LANES:
        states[:n_active], emitted = transducer.step(
            states[:n_active], symbols[position:].take(starts[:n_active])
        )
        counts[:n_active] += emitted
        position += 1
    for lane in range(n_active):
        states[lane], emitted = transducer.walk(
            int(states[lane]), symbols[starts[lane] + position : stops[lane]]
        )
        counts[lane] += emitted
    inverse_order = np.argsort(order)
    return states[inverse_order], counts[inverse_order]
