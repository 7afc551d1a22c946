"""Read a directory tree of Turtle files. Large files are split and decoded in parallel."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, islice, takewhile
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import BLANK_PREFIX, TRIPLE_COLUMNS, TRIPLE_SCHEMA
from triplemill.operators.ranking import with_exclusive_prefix_sum
from triplemill.scratch import materialize
from triplemill.session import register_module_by_value
from triplemill.sizing import broadcast_if_small
from triplemill.sources.files import FileSet
from triplemill.sources.pieces import read_pieces
from triplemill.sources.rdf_syntax import ENCODED_LABEL_MARK
from triplemill.sources.turtle_cuts import TURTLE_SYNTAX, restore_decoder_state
from triplemill.sources.turtle_decoder import Decoder, tokenize

register_module_by_value(__name__)

_ROWS_PER_BATCH = 10_000
_DECODED_SCHEMA = (
    f"source_file string, offset bigint, error string, ordinal int, {TRIPLE_SCHEMA}"
)
_ENCODED_LABEL = re.compile(rf"{ENCODED_LABEL_MARK}((?:[0-9A-F]{{2}})*)")


class _EndOfSplit(Exception):
    """Raised when the decoder requests a token that belongs to the next split."""


@dataclass(frozen=True)
class TurtleReadResult:
    """Decoded Turtle files, materialized once for reuse across jobs."""

    decoded: DataFrame

    @property
    def errors(self) -> DataFrame:
        """The first syntax error in each invalid file, as ``source_file, error``."""
        return _first_error_per_file(self.decoded)

    @property
    def statements(self) -> DataFrame:
        """The triples from all valid files with their ``source_file``, including duplicates."""
        return self._valid.select("source_file", *TRIPLE_COLUMNS)

    def in_order(self) -> DataFrame:
        """Return the statements with a 1-based ``position`` across all files in name order."""
        valid = self._valid
        split_counts = valid.groupBy("source_file", "offset").count()
        row_offsets = with_exclusive_prefix_sum(
            split_counts, ["source_file", "offset"], "count", "before"
        )
        with_offsets = valid.join(
            broadcast_if_small(row_offsets), ["source_file", "offset"]
        )
        return with_offsets.selectExpr(
            *TRIPLE_COLUMNS, "before + ordinal + 1 AS position"
        )

    @cached_property
    def _valid(self) -> DataFrame:
        """Rows from valid files. An error also excludes a file's earlier rows and other splits."""
        invalid_files = self.decoded.where(F.isnotnull("error")).select("source_file")
        return self.decoded.join(
            broadcast_if_small(invalid_files), "source_file", "left_anti"
        )


def read_turtle(files: FileSet, shared_labels: bool = False) -> TurtleReadResult:
    """Decode Turtle 1.1 files. An invalid file produces an error and no triples.

    Blank nodes are named from their file and their label or offset, so names are unique per file
    and stable across runs. With ``shared_labels``, the files are treated as parts of one export and
    labels are preserved. Relative IRIs are left unchanged in files without a base.
    """
    return TurtleReadResult(
        materialize(_decode(files, shared_labels, keep_triples=True))
    )


def find_syntax_errors(files: FileSet) -> DataFrame:
    """Return ``source_file, error`` for each invalid file, without the cost of storing triples."""
    return _first_error_per_file(
        _decode(files, shared_labels=False, keep_triples=False)
    )


def _first_error_per_file(decoded: DataFrame) -> DataFrame:
    errors = decoded.where(F.isnotnull("error"))
    return errors.groupBy("source_file").agg(F.min_by("error", "offset").alias("error"))


def _decode(files: FileSet, shared_labels: bool, keep_triples: bool) -> DataFrame:
    splits = read_pieces(files, TURTLE_SYNTAX).withColumn(
        "text", F.col("text").cast("binary")
    )
    decode = partial(
        _decode_splits, shared_labels=shared_labels, keep_triples=keep_triples
    )
    return splits.mapInArrow(decode, _DECODED_SCHEMA)


def _decode_splits(
    batches: Iterator[pa.RecordBatch], shared_labels: bool, keep_triples: bool
) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        start_ordinal = 0
        try:
            for triples in _iter_triple_batches(split, shared_labels):
                if keep_triples and triples:
                    yield _to_record_batch(split, start_ordinal, triples)
                start_ordinal += len(triples)
        except ValueError as error:
            yield _to_record_batch(
                split, start_ordinal, [(None,) * len(TRIPLE_COLUMNS)], str(error)
            )


def _iter_triple_batches(
    piece: dict[str, Any], shared_labels: bool
) -> Iterator[list[tuple]]:
    directives, replay_tokens = restore_decoder_state(piece["preamble"])
    replay_text, file_offsets = "", {}
    for token_text, file_offset in replay_tokens:
        file_offsets[len(replay_text)] = file_offset
        replay_text += f"{token_text} "

    def to_file_offset(text_offset: int) -> int:
        return file_offsets.get(
            text_offset, piece["offset"] + text_offset - len(replay_text)
        )

    decoder = Decoder(
        _make_blank_node_namer(piece["file_name"], to_file_offset, shared_labels)
    )
    tokens, replay_done = tokenize(replay_text + piece["text"].decode()), False

    def replay_preamble() -> Iterator[re.Match]:
        nonlocal replay_done
        yield from islice(tokens, len(replay_tokens))
        decoder.triples, replay_done = [], True

    def iter_until_split_end() -> Iterator[re.Match]:
        yield from takewhile(lambda token: token.lastgroup != "end", tokens)
        raise _EndOfSplit

    token_stream = chain(
        replay_preamble(), iter_until_split_end() if piece["pauses"] else tokens
    )
    first_line = piece["first_line"] - replay_text.count("\n")
    with suppress(_EndOfSplit):
        for _ in decoder.read(directives).step_through(token_stream, first_line):
            if len(decoder.triples) > _ROWS_PER_BATCH and replay_done:
                yield decoder.triples
                decoder.triples = []
    yield decoder.triples


def _to_record_batch(
    piece: dict[str, Any],
    start_ordinal: int,
    triples: list[tuple],
    error: str | None = None,
) -> pa.RecordBatch:
    count = len(triples)
    columns = {
        "source_file": pa.repeat(piece["file_name"], count),
        "offset": pa.repeat(piece["offset"], count),
        "error": pa.repeat(pa.scalar(error, pa.string()), count),
        "ordinal": pa.array(range(start_ordinal, start_ordinal + count), pa.int32()),
    }
    for column, values in zip(TRIPLE_COLUMNS, zip(*triples, strict=True), strict=True):
        columns[column] = pa.array(values, pa.string())
    return pa.record_batch(columns)


def _make_blank_node_namer(
    file_name: str, to_file_offset: Callable[[int], int], shared_labels: bool
) -> Callable[[str | int], str]:
    file_prefix = (
        f"{BLANK_PREFIX}f{hashlib.sha256(file_name.encode()).hexdigest()[:20]}"
    )

    def name_blank_node(label: str | int) -> str:
        if isinstance(label, int):
            return f"{file_prefix}-{to_file_offset(label)}"
        if not shared_labels:
            return f"{file_prefix}_{label}"
        if encoded := _ENCODED_LABEL.fullmatch(label):
            label = bytes.fromhex(encoded[1]).decode()
        return BLANK_PREFIX + label

    return name_blank_node
