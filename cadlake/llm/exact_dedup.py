"""Exact duplicates by sorting documents by their content.

White space is normalised, sampled splitters deal the texts out by range, and
each partition is sorted on disk as needed, so that equal texts are neighbours
and a comparison with the row before finds them. The leading bytes of a text,
its digest and the document's id make up the sort key: whole texts as splitters
would not fit the driver, and the id lets a group of copies of any size spread
over several partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.llm.common import SPACE, python_ready, settled, text_of

#: Characters of the text that lead the sort key.
HEAD_CHARS = 32

RUNS = "doc_id long, keep_id long, group_size long, text_sha256 string, at_edge boolean"


def _as_runs(ids: pa.Array, digests: pa.Array, starts: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
    """Rows with the first id and the length of their run."""
    sizes = np.diff(np.append(starts, len(ids)))
    first = pa.array(np.repeat(starts, sizes))
    columns = [ids, ids.take(first), pa.array(np.repeat(sizes, sizes)), digests.take(first), pa.array(np.repeat(edges, sizes))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "keep_id", "group_size", "text_sha256", "at_edge"])


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal neighbours in a sorted partition of (doc_id, body, digest).

    The last run of a batch may go on in the next one, so its ids wait, and its
    text is kept once. The first and the last run of the partition are marked,
    as their group may go on in the partition before or after it.
    """
    waiting: list[pa.Array] = []
    text = digest = None
    at_edge = True
    for ids, texts, digests in (batch.columns for batch in batches if batch.num_rows):
        differs = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(texts[0].as_py() != text, differs))
        if not len(starts):
            waiting.append(ids)
            continue
        if waiting:
            waiting.append(ids[: starts[0]])
            run = pa.concat_arrays(waiting)
            yield _as_runs(run, pa.repeat(digest, len(run)), np.array([0]), np.array([at_edge]))
            at_edge = False
        begin, last = starts[0], starts[-1]
        if last > begin:
            edges = np.zeros(len(starts) - 1, dtype=bool)
            edges[0], at_edge = at_edge, False
            yield _as_runs(ids[begin:last], digests[begin:last], starts[:-1] - begin, edges)
        waiting, text, digest = [ids[last:]], texts[last].as_py(), digests[last]
    if waiting:
        run = pa.concat_arrays(waiting)
        yield _as_runs(run, pa.repeat(digest, len(run)), np.array([0]), np.array([True]))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when they are identical after each run of white space has
    become one space; a missing text counts as empty. The row with the smallest
    doc_id stays; a row without one stays only if its whole group has none, and
    then, as among rows that share the smallest id, all such rows are kept.
    ``text_sha256`` is the digest of the normalised text. Other columns of
    ``docs`` are ignored.
    """
    python_ready(docs.sparkSession)
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.regexp_replace(text_of(docs), SPACE, " ").alias("body"))
    keyed = rows.select("doc_id", "body", F.sha2("body", 256).alias("digest"), F.substring("body", 1, HEAD_CHARS).alias("head"))
    order = [F.col("head"), F.col("digest"), F.col("doc_id").asc_nulls_last()]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "body", "digest")
    runs = settled(ordered.mapInArrow(_runs, RUNS))
    # At most two groups for each partition reach its edges.
    whole = runs.where("at_edge").groupBy("text_sha256").agg(F.min("keep_id").alias("first"), F.count("*").alias("rows"))
    joined = runs.join(F.broadcast(whole), "text_sha256", "left")
    keep, size = F.when(F.col("rows").isNull(), F.col("keep_id")).otherwise(F.col("first")), F.coalesce("rows", "group_size")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return joined.select("doc_id", keep.alias("keep_id"), size.alias("group_size"), "text_sha256").select(
        "doc_id", "keep_id", "group_size", kept, "text_sha256"
    )
