"""Language identification by prediction by partial matching over bytes.

Each language has a context tree: for the last three, two, one or no bytes, how
often each byte came next. A byte unseen in a context costs an escape and is
looked up in the next shorter one, down to all 256 bytes alike. The statistics
are counted once from labelled texts and then frozen, so the cost of a byte
depends on the context alone. All costs are worked out beforehand into one
table, and the exact code length of a whole text under every language is a sum
of look-ups. The language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastry.llm.common import map_batches, utf8

ORDER = 3
#: Labelled texts learned from per language, about.
TEXTS_PER_LANGUAGE = 400
#: Size of the cost table. The contexts of three bytes that don't fit are looked up by two.
TABLE_BYTES = 64 << 20
SLICE = 1 << 20
START = b"\n" * ORDER


@dataclass
class Model:
    """Frozen costs in bits: ``costs[rows[context] * len(alphabet) + symbol]`` for each language."""

    languages: list[str]
    symbol: np.ndarray  # of each byte
    rows: np.ndarray  # of each context of three symbols, oldest first
    costs: np.ndarray  # a row of languages for each symbol in each context


def gram_counts(labelled: DataFrame) -> DataFrame:
    """How often each run of four bytes occurs per language: lang, gram, n.

    The texts of a language come together, so that there are few partial counts.
    """
    def run(batch: pa.RecordBatch) -> list | None:
        langs = np.array(batch.column("lang").to_pylist())
        texts = utf8(batch.column("text"))
        out: list[tuple[str, np.ndarray, np.ndarray]] = []
        for lang in np.unique(langs):
            joined = np.frombuffer(b"".join(START + texts[i] for i in np.flatnonzero(langs == lang)), np.uint8)
            padded = joined.astype(np.uint32)
            grams, n = np.unique(padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:],
                                 return_counts=True)
            out.append((lang, grams, n))
        return [np.concatenate([np.full(len(g), lang, object) for lang, g, _ in out]),
                np.concatenate([g for _, g, _ in out]), np.concatenate([n for *_, n in out])]

    return map_batches(labelled.select("lang", "text").repartition("lang"), run, "lang string, gram long, n long").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n"))


def sample(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """About that many distinct texts of each language, or all if there are fewer, drawn by a hash of the text: lang, text."""
    usable = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL AND text != ''")
    distinct = usable.select("lang", F.xxhash64("text").alias("mark")).distinct()
    sizes = {r.lang: r.n for r in distinct.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return usable.limit(0)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    return usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= share[F.col("lang")] * float(1 << 30)).distinct()


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model | None:
    """Learn from rows with text and lang; others are ignored. None if there are no such rows.

    Copies of a text count once. A language with more texts than
    ``texts_per_language`` is learned from about that many whole ones.
    """
    counts = gram_counts(sample(labelled, texts_per_language)).toArrow()
    if not counts.num_rows:
        return None
    return build(np.array(counts["lang"].to_pylist()), counts["gram"].to_numpy(), counts["n"].to_numpy())


def build(lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> Model:
    """The cost table of counted runs of four bytes."""
    languages, of = np.unique(lang, return_inverse=True)
    order = np.lexsort((of, gram))
    gram, n, of = gram[order], n[order].astype(np.float64), of[order]
    octets = np.stack([gram >> shift & 255 for shift in (24, 16, 8, 0)])
    seen = np.unique(octets)
    symbol = np.full(256, len(seen), np.int32)  # the last symbol stands for bytes never seen
    symbol[seen] = np.arange(len(seen))
    size = len(seen) + 1
    octets = symbol[octets].astype(np.int64)
    most = TABLE_BYTES // (4 * size * len(languages))

    unseen = np.full((1, size, len(languages)), 1 / 256)
    tables, rows = [], np.zeros(1, np.int64)
    shorter, made = unseen, 0
    for length in range(ORDER + 1):
        code = np.zeros(len(gram), np.int64)
        for part in octets[ORDER - length:ORDER]:
            code = code * size + part
        contexts, at, weight = np.unique(code, return_inverse=True, return_counts=True)
        if length == ORDER and len(contexts) > most:  # those with most different bytes after them
            keep = np.sort(np.argsort(-weight, kind="stable")[:most])
            place = np.full(len(contexts), -1)
            place[keep] = np.arange(len(keep))
            at, contexts = place[at], contexts[keep]
        used = at >= 0
        counts = np.zeros((len(contexts), size, len(languages)))
        np.add.at(counts, (at[used], octets[ORDER][used], of[used]), n[used])
        total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        base = shorter if length == 0 else shorter[rows[contexts % size ** (length - 1)] - (made - len(shorter))]
        with np.errstate(invalid="ignore"):
            chance = np.where(counts > 0, counts / (total + kinds), base * kinds / (total + kinds))
        chance = np.where(total > 0, chance, base)
        if length:
            rows = np.tile(rows, size)
        rows[contexts] = made + np.arange(len(contexts))
        tables.append(-np.log2(chance).astype(np.float32))
        shorter, made = chance, made + len(contexts)
    return Model(languages.tolist(), symbol, rows.astype(np.int32), np.concatenate(tables).reshape(-1, len(languages)))


def code_lengths(model: Model, texts: list[bytes]) -> np.ndarray:
    """Bits that each whole text takes under each language."""
    size = int(model.symbol.max()) + 1
    symbols = model.symbol[np.frombuffer(b"".join(START + t for t in texts) or START, np.uint8)]
    sizes = np.array([len(t) + ORDER for t in texts])
    ends = np.cumsum(sizes)
    bits = np.zeros((len(texts), len(model.languages)))
    for a in range(ORDER, len(symbols), SLICE):
        b = min(a + SLICE, len(symbols))
        context = (symbols[a - 3:b - 3] * size + symbols[a - 2:b - 2]) * size + symbols[a - 1:b - 1]
        costs = model.costs[model.rows[context] * size + symbols[a:b]]
        first, last = np.searchsorted(ends, [a, b - 1], "right")
        starts = (ends - sizes)[first:last + 1]
        for skip in range(ORDER):  # the bytes that stand before a text cost nothing
            before = starts + skip - a
            costs[before[(before >= 0) & (before < b - a)]] = 0
        bits[first:last + 1] += np.add.reduceat(costs, np.maximum(starts - a, 0), dtype=np.float64)
    return bits


def predict(model: Model | None, texts: list[bytes], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The likeliest language of each text, its score and the bits that a byte takes.

    ``score`` is the chance of that language if all learned ones are equally
    likely beforehand. Without ``letters`` or a model, the language is ``und``
    and ``score`` 0. Equal codes go to the first language in alphabetical order.
    """
    if model is None:
        return np.full(len(texts), "und", object), np.zeros(len(texts)), np.full(len(texts), np.nan)
    bits = code_lengths(model, texts)
    least = bits.min(1)
    chance = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
    return (np.where(letters, np.array(model.languages, object)[bits.argmin(1)], "und"), np.where(letters, chance, 0.0),
            least / np.maximum([len(t) for t in texts], 1))


def has_letters() -> Column:
    """Whether ``text`` has a letter."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify(documents: DataFrame, model: Model | None) -> DataFrame:
    """The likeliest language of every whole text: doc_id, lang_pred, score, bits_per_byte.

    See ``predict``. Only the text is looked at; repeated rows are each judged,
    and an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> list:
        letters = batch.column("letters").to_numpy(zero_copy_only=False)
        return [batch.column("doc_id"), *predict(shared.value, utf8(batch.column("text")), letters)]

    return map_batches(documents.select("doc_id", "text", has_letters().alias("letters")), run,
                       "doc_id long, lang_pred string, score double, bits_per_byte double", at_once=1 << 21)


def keep_identified(documents: DataFrame, model: Model | None) -> DataFrame:
    """The rows whose text is in a learned language, all columns unchanged but ``lang``, which is filled in where null.

    These are the texts with letters, null and empty ones have none. Without a
    model, ``lang`` is unchanged too.
    """
    known = documents.where(has_letters())
    if model is None:
        return known
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place, columns = documents.columns.index("lang"), len(documents.columns)

    def run(batch: pa.RecordBatch) -> list:
        found, *_ = predict(shared.value, utf8(batch.column("text")), np.ones(batch.num_rows, bool))
        filled = [new if lang is None else lang for lang, new in zip(batch.column(place).to_pylist(), found)]
        return [filled if i == place else batch.column(i) for i in range(columns)]

    return map_batches(known, run, documents.schema, at_once=1 << 21)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept apart for measuring: one third, by the CRC-32 of its id's digits."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1
