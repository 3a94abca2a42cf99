"""Packing: token sequences of one length that follow the corpus's source mixture.

Each source is a queue of documents. In every round of a deficit round-robin a
source earns credit in proportion to its target share, one window's worth over
all sources, and sends documents while its credit covers them; what is left
over is carried on. The round that sends a document depends only on the tokens
queued up to its end, so rounds are computed for all documents at once from
running sums, and the deficit carries over every window and partition. The
documents in that order are one stream of tokens, cut into windows.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.llm.frames import read_documents, running_sum
from vejrlake.llm.textarrays import ranges, slices
from vejrlake.llm.tokens import id_crcs, stored_ids, tokenizer_text
from vejrlake.operators.joins import small_side

WINDOW = 4096
END_ID = 2

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def schedule(queued: DataFrame, window: int = WINDOW, shares: Mapping[str, float] | None = None) -> DataFrame:
    """Place of each document in the packed stream.

    ``queued`` has ``source``, ``row`` (order within the source) and
    ``n_tokens``. ``shares`` are target weights by source; sources without one,
    or all if there are none, get their own share of the corpus's tokens. Adds
    ``position``, the tokens before the document.
    """
    placed = running_sum(queued, ["source", "row"], "n_tokens", "_before")
    sources = placed.groupBy("source").agg(F.min("_before").alias("_first"), F.sum("n_tokens").alias("_size"))
    natural = F.col("_size") / F.lit(queued.agg(F.sum("n_tokens")).first()[0] or 1)
    share = F.coalesce(F.create_map(*[F.lit(x) for kv in shares.items() for x in kv])[F.col("source")], natural) if shares else natural
    quantum = small_side(sources.select(F.col("source").alias("_source"), "_first", (share * window).alias("_quantum")))
    rounds = (placed.join(quantum, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_round", F.ceil((F.col("_before") - F.col("_first") + F.col("n_tokens")) / F.col("_quantum"))))
    return running_sum(rounds.select("source", "row", "n_tokens", "_round"), ["_round", "source", "row"], "n_tokens", "position").drop("_round")


def sequence_borders(total: int, window: int) -> np.ndarray:
    """Borders of the sequences after the last full window: lengths are powers of two, so none needs padding."""
    rest = total % window
    sizes = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return total - rest + np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)


def pack_documents(docs: DataFrame, definition: str, window: int = WINDOW, end_id: int = END_ID,
                   shares: Mapping[str, float] | None = None) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens; one row for each piece of a document.

    Texts are encoded once; their ids are stored, and cut into pieces when each
    document has its place. Null or repeated ids and repeated rows are packed
    like any other.
    A null text counts as empty and gives only ``end_id``; a null source is a
    source of its own. All sequences are full but the last few, whose lengths
    are falling powers of two. An empty table gives no pieces.
    """
    numbered = docs.select("doc_id", "text", "source").withColumn("row", F.monotonically_increasing_id())
    encoded, width = stored_ids(numbered, definition, end_id, ["row", "doc_id", "source"])
    counts = encoded.select("source", "row", "n_tokens")
    total = counts.agg(F.sum("n_tokens")).first()[0] or 0
    tail = sequence_borders(total, window)
    full = total // window

    def cut(batches):
        for batch in slices(batches, "ids"):
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), width)
            position, size = batch.column("position").to_numpy(), batch.column("n_tokens").to_numpy()
            borders = np.concatenate([[0], np.cumsum(size)])
            first, last = position // window, (position + size - 1) // window
            inner = ranges(first + 1, last - first) * window
            owner = np.repeat(np.arange(len(size)), last - first)
            late = np.flatnonzero(position + size > tail[0])
            for i in late:
                more = tail[(tail > position[i]) & (tail < position[i] + size[i]) & (tail % window != 0)]
                inner, owner = np.append(inner, more), np.append(owner, np.full(len(more), i))
            begins = np.append(position, inner)
            owner = np.append(np.arange(len(size)), owner)
            order = np.lexsort((begins, owner))
            begins, owner = begins[order], owner[order]
            ends = np.append(begins[1:], 0)
            final = np.append(owner[1:] != owner[:-1], True)
            ends[final] = (position + size)[owner[final]]
            late_sequence = np.searchsorted(tail, begins, side="right") - 1
            in_tail = begins >= tail[0]
            start, shift = begins - position[owner], borders[owner] - position[owner]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner))] + [pa.array(a) for a in (
                    start, ends - begins, id_crcs(ids, begins + shift, ends + shift), size[owner],
                    np.where(in_tail, full + late_sequence, begins // window),
                    np.where(in_tail, begins - tail[np.maximum(late_sequence, 0)], begins % window))],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    places = schedule(counts, window, shares).select("row", "position")
    return encoded.join(places, "row").select("doc_id", "n_tokens", "ids", "position").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECES}")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(read_documents(spark, data_dir, "doc_id", "text", "source"), tokenizer_text())
