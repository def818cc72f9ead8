"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.runtime import ship_package
from cadlake.sources.sinks import checkpoint_dir

#: White space that separates words: space, tab and the line breaks of ASCII.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: The token that ends every document; no word is empty.
END = b""

#: Bytes of text handed to a Python worker at once. Long documents would
#: otherwise meet in batches of a fixed number of rows.
BATCH_BYTES = 6 * 1024 * 1024


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps, and tasks repeated after an executor is lost, read the stored
    rows instead of computing them again.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def python_ready(spark: SparkSession) -> None:
    """Lets Python workers import this package and bounds the batches they get."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_of(df: DataFrame) -> Column:
    """The text column, a missing text counting as an empty one."""
    return F.coalesce(df["text"], F.lit(""))


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column."""
    return column.cast(pa.large_binary()).to_pylist()


def tokens_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The tokens of all texts, one text after the other, and how many each text has.

    Tokens are the words in lower case (A-Z only), then one end.
    """
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.large_string())))
    # The space leaves an empty word at the end; an empty text has one already.
    none, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    ended = pc.if_else(pc.equal(texts, none), texts, pc.binary_join_element_wise(texts, none, space))
    words = pc.ascii_split_whitespace(ended)
    return words.flatten().cast(pa.large_binary()), pc.list_value_length(words).to_numpy(zero_copy_only=False)


def in_part(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document falls into one of several parts by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for a stored table of at most ``max_rows`` rows; a larger one is shuffled."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold whole groups of rows, from batches sorted by their first column, a number.

    A table may hold several groups. Only the last group of a batch waits for the next batch.
    """
    held: list[pa.RecordBatch] = []
    for batch in (b for b in batches if b.num_rows):
        keys = batch.column(0).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or held[-1].column(0)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of every run of equal keys."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    return pairwise([0, *cuts.tolist(), len(keys)])
