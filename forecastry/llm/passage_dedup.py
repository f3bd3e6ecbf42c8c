"""Removal of every passage of 200 bytes that occurs more than once, by hashes of growing pieces.

Every start of a 200-byte string is ranked by growing pieces of that string,
and starts whose piece is unique drop out. Ranks are hashes of the pieces, which
Spark groups.

1. 50 bytes. The piece is the one with the least hash in the string, wherever in
   it. Neighbouring starts share it, so they are ranked as one block: about one
   row per 75 bytes of text. Blocks with a unique piece are done. If all blocks
   with one piece have the same surroundings, all their starts are repeated.
2. Up to 350 bytes. The other blocks are grouped by their whole surroundings.
   Those with equal ones are repeated, and one of each group goes on.
3. 125 bytes. Each half of a block's starts is ranked by the longest piece that
   they have in common.
4. 200 bytes. Each start of the halves that go on is ranked by its whole passage.

Texts are shuffled compressed, once for step 3 and once to cut the passages out.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastry.llm.common import map_batches, packed_texts, utf8
from forecastry.llm.shingles import prefix_hashes, run_hashes
from forecastry.storage import run_folder

PASSAGE, PIECE, HALF = 200, 50, 75
#: Longer texts are ranked slice by slice. A block cut by a slice's edge is settled in the later steps.
SLICE = 1 << 20
PLACE = np.uint64((1 << 24) - 1)


def blocks(data: np.ndarray) -> list[np.ndarray]:
    """The starts of passages in blocks that share their least piece.

    Returns for each block the piece's hash, the hash of the surroundings, the
    first start, how many starts there are, and where the piece lies behind the
    first one. Of equal pieces the leftmost counts.
    """
    starts = len(data) - PASSAGE + 1
    sums = prefix_hashes(data)
    places = np.arange(len(data) - PIECE + 1)
    pieces = run_hashes(sums, places, places + PIECE)
    least, width, window = pieces & ~PLACE | places.astype(np.uint64), 1, PASSAGE - PIECE + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:starts], least[window - width:])
    at = (least & PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    n, behind = np.diff(first, append=starts), at[first] - first
    around = run_hashes(sums, first, first + n - 1 + PASSAGE) + (behind * 512 + n).astype(np.uint64)
    return [pieces[at[first]].view(np.int64), around.view(np.int64), first, n, behind]


def text_blocks(documents: DataFrame) -> DataFrame:
    """The blocks of every text: doc_id, piece, around, start, n, behind."""
    def run(batch: pa.RecordBatch) -> list | None:
        ids, found = [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
            data = np.frombuffer(text, np.uint8)
            for offset in range(0, len(data) - PASSAGE + 1, SLICE):
                part = blocks(data[offset:offset + SLICE + PASSAGE - 1])
                part[2] = part[2] + offset
                ids.append(np.full(len(part[0]), doc_id))
                found.append(part)
        return [np.concatenate(ids), *map(np.concatenate, zip(*found))] if found else None

    return map_batches(documents.select("doc_id", "text").where("doc_id IS NOT NULL"), run,
                       "doc_id long, piece long, around long, start int, n int, behind int")


def halves(reps: DataFrame, documents: DataFrame) -> DataFrame:
    """Each block's starts in two parts: doc_id, common piece, first start, bytes from there on, and ``known``."""
    def run(batch: pa.RecordBatch) -> list | None:
        out = [[] for _ in range(5)]
        unpacker = zstandard.ZstdDecompressor()
        for row in batch.to_pylist():
            text = unpacker.decompress(row["packed"])
            data = np.frombuffer(text, np.uint8)
            for block in row["blocks"]:
                start, end = block["start"], block["start"] + block["n"]
                piece = start + block["behind"]
                middle = min(max(piece - HALF, start), end)
                for a, b, low in ((start, middle, piece - HALF - 1), (middle, end, piece)):
                    if a < b:
                        high = low + PASSAGE - HALF if low == piece else piece + PIECE
                        common = hashlib.blake2b(text[low:high], digest_size=8).digest()
                        for column, value in zip(out, (row["doc_id"], int.from_bytes(common, "little", signed=True), a,
                                                       text[a:b - 1 + PASSAGE], block["known"])):
                            column.append(value)
        return out if out[0] else None

    wanted = reps.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "behind", "known")).alias("blocks"))
    return map_batches(packed_texts(documents).join(wanted, "doc_id"), run,
                       "doc_id long, common long, start int, bytes binary, known boolean")


def single_starts(parts: DataFrame) -> DataFrame:
    """Every start of the parts with the hash of its passage: passage, doc_id, start, and the part's ``known``."""
    def run(batch: pa.RecordBatch) -> list:
        out = [[] for _ in range(4)]
        for doc_id, first, data, known in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "bytes", "known"))):
            inside = np.arange(len(data) - PASSAGE + 1)
            passages = run_hashes(prefix_hashes(np.frombuffer(data, np.uint8)), inside, inside + PASSAGE)
            for column, value in zip(out, (passages.view(np.int64), np.full(len(inside), doc_id), first + inside,
                                           np.full(len(inside), known))):
                column.append(value)
        return [np.concatenate(column) for column in out]

    return map_batches(parts, run, "passage long, doc_id long, start int, known boolean")


def recurring(rows: DataFrame, piece: str, folder: str) -> DataFrame:
    """The rows whose piece stands in several rows.

    Spark counts before the shuffle, too, and the counts are written below
    ``folder`` so that it can split the join on a very common piece.
    """
    rows.groupBy(piece).agg(F.count("*").alias("times")).where("times > 1").select(piece).write.parquet(f"{folder}/{piece}")
    return rows.join(rows.sparkSession.read.parquet(f"{folder}/{piece}"), piece)


def joined_runs(starts: DataFrame) -> DataFrame:
    """Neighbouring starts of a text as runs, cut at every 256th byte: doc_id, start, n."""
    near = starts.groupBy("doc_id", F.expr("start div 256")).agg(F.array_sort(F.collect_set("start")).alias("at"))
    return near.selectExpr("doc_id", """inline(arrays_zip(array_except(at, transform(at, x -> x + 1)),
        array_except(at, transform(at, x -> x - 1)))) AS (start, last)""").selectExpr("doc_id", "start", "last - start + 1 AS n")


def cut_out(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Every text without the passages that begin in its runs: doc_id, n_bytes, n_removed, n_spans, kept."""
    def run(batch: pa.RecordBatch) -> list:
        out = [[] for _ in range(4)]
        unpacker = zstandard.ZstdDecompressor()
        for packed, found in zip(batch.column("packed").to_pylist(), batch.column("runs").to_pylist()):
            data = np.frombuffer(unpacker.decompress(packed), np.uint8)
            covered = np.zeros(len(data) + 1, np.int32)
            for part in found or ():
                covered[part["start"]] += 1
                covered[part["start"] + part["n"] - 1 + PASSAGE] -= 1
            gone = np.cumsum(covered)[:-1] > 0
            for column, value in zip(out, (len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()),
                                           data[~gone].tobytes())):
                column.append(value)
        return [batch.column("doc_id"), *out]

    per_text = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return map_batches(packed_texts(documents).join(per_text, "doc_id", "left"), run,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Every text without the bytes of passages that occur more than once, in it or in any text.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    ``kept``, the remaining UTF-8 bytes, which may begin or end inside a
    character. Passages are judged on the texts as they come in and never reach
    from one text into another. ``documents`` needs a unique doc_id, and text;
    other columns are ignored. Null and short texts lose nothing. An empty table
    gives an empty result.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "passages")
    placed = text_blocks(documents)
    pieces = placed.groupBy("piece").agg(
        F.count("*").alias("times"), F.min("around").alias("one"), F.max("around").alias("two")).where("times > 1").checkpoint()  # so that Spark can split a join on a very common piece
    placed.join(pieces, "piece").select(
        "doc_id", "start", "n", "behind", F.when(F.col("one") != F.col("two"), F.col("piece")).alias("piece"),
        F.when(F.col("one") != F.col("two"), F.col("around")).alias("around")).write.parquet(f"{folder}/ranked")
    ranked = spark.read.parquet(f"{folder}/ranked")

    open_ = ranked.where("piece IS NOT NULL")
    surroundings = open_.groupBy("piece", "around").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "start", "n", "behind")).alias("block")).checkpoint()
    again = open_.join(surroundings.where("times > 1").select("piece", "around"), ["piece", "around"])
    halves(surroundings.select("block.*", (F.col("times") > 1).alias("known")), documents).write.parquet(f"{folder}/halves")
    single_starts(recurring(spark.read.parquet(f"{folder}/halves"), "common", folder)).write.parquet(f"{folder}/starts")
    single = joined_runs(recurring(spark.read.parquet(f"{folder}/starts"), "passage", folder).where("NOT known"))
    runs = ranked.where("piece IS NULL").select("doc_id", "start", "n").union(
        again.select("doc_id", "start", "n")).union(single)
    return cut_out(documents, runs)
