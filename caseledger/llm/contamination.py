"""Find benchmark passages in documents by winnowed fingerprints, with Spark functions only.

Every ``gram``-word run of a text is hashed, and of each ``window - gram + 1``
successive hashes the smallest is kept. A run of ``window`` words therefore
always keeps one of its own hashes, in the document and in the benchmark item
alike, so no shared run of that length is missed. Documents that share a kept
hash with the benchmark are candidates; there, hits are extended to exact word
positions by looking up every ``window``-word run.

Items shorter than a window are one window of their own length, looked up as is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger import session
from caseledger.llm.tokens import alnum_words, let

#: A table of at most this many narrow rows is copied to every executor; a larger one is joined by a shuffle.
BROADCAST_ROWS = 500_000
_REST = 1 << 30


def _combined(values: Column, length: int, merge) -> Column:
    """``merge`` over every run of ``length`` neighbours, in a logarithmic number of passes."""
    covered = 1
    while covered < length:
        shift = min(covered, length - covered)
        values = _merged(values, shift, merge)
        covered += shift
    return values


def _merged(values: Column, shift: int, merge) -> Column:
    return let(values, lambda a: F.zip_with(F.slice(a, 1, F.greatest(F.size(a) - shift, F.lit(0))),
                                            F.slice(a, shift + 1, _REST), merge))


def _runs(hashes: Column, length: int) -> Column:
    """A hash of every run of ``length`` words."""
    return _combined(hashes, length, lambda a, b: F.xxhash64(a, b))


def _winnowed(hashes: Column, window: int, gram: int) -> Column:
    return F.array_distinct(_combined(_runs(hashes, gram), window - gram + 1, lambda a, b: F.least(a, b)))


def _hashes(text: Column) -> Column:
    return F.transform(alnum_words(text), lambda w: F.xxhash64(w))


def _marked(runs: Column, length: int) -> Column:
    """Run hashes that runs of other lengths don't share."""
    return F.transform(runs, lambda h: F.xxhash64(h, F.lit(length)))


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["row_id"].eqNullSafe(b["row_id"]) & (a["text_hash"] == b["text_hash"])


def _rows(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(F.col(id_column).alias("row_id"), F.xxhash64(text_column).alias("text_hash"),
                            F.col(text_column).alias("text"))


def _item_runs(items: DataFrame, lengths: list[int], runs) -> DataFrame:
    """``item_id`` and ``hash``: each item's ``runs(words, length)``, its length being its words or at most the last one."""
    own = F.least(F.size("words"), F.lit(lengths[-1]))
    found = [items.where(own == n).select("item_id", F.explode(runs(F.col("words"), n)).alias("hash")) for n in lengths]
    return reduce(DataFrame.union, found).distinct()


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13, gram: int = 8, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Each row's id, ``text_hash``, ``n_words``, ``n_hit`` (words inside shared windows) and ``items`` (their ids).

    ``benchmark`` has columns ``item_id`` and ``text``; an item without words
    is never found, and one without an id marks words but isn't listed. A null
    or empty text has no words. Repeated rows come back each. Only the named
    columns are read.
    """
    items = session.cut_lineage(benchmark.select("item_id", _hashes(F.col("text")).alias("words")).where(F.size("words") > 0))
    short = [r[0] for r in items.where(F.size("words") < window).select(F.size("words")).distinct().collect()]
    lengths = [*sorted(short), window]

    def marks(words: Column, length: int) -> Column:
        return _winnowed(words, window, gram) if length == window else _marked(_runs(words, length), length)

    def windows(words: Column, length: int) -> Column:
        return _marked(_runs(words, length), length)

    item_marks = _small(_item_runs(items, lengths, marks).select("hash").distinct())
    item_windows = _small(_item_runs(items, lengths, windows))
    rows = _rows(documents, id_column, text_column)

    # One pass over all texts: a row's marks, and a null that keeps rows without any and counts repeated ones.
    marked = rows.select("row_id", "text_hash", _hashes(F.col("text")).alias("words")).select(
        "row_id", "text_hash", F.size("words").cast("long").alias("n_words"),
        F.explode(let(F.col("words"), lambda w: F.concat(F.array(F.lit(None).cast("long")), *(marks(w, n) for n in lengths)))).alias("hash"))
    seen = marked.join(item_marks.withColumn("shared", F.lit(True)), "hash", "left").groupBy("row_id", "text_hash").agg(
        F.first("n_words").alias("n_words"), F.count_if(F.col("hash").isNull()).alias("copies"), F.max("shared").alias("shared"))
    seen = session.cut_lineage(seen)

    candidates = _small(seen.where("shared").select("row_id", "text_hash"))
    texts = rows.join(candidates, _same_row(rows, candidates), "left_semi")
    places = lambda n: F.transform(windows(F.col("words"), n), lambda h, i: F.struct(
        i.alias("start"), (i + n).alias("end"), h.alias("hash")))
    hits = (texts.select("row_id", "text_hash", _hashes(F.col("text")).alias("words"))
            .select("row_id", "text_hash", F.explode(F.concat(*map(places, lengths))).alias("w"))
            .select("row_id", "text_hash", "w.start", "w.end", "w.hash")
            .join(item_windows, "hash")
            .groupBy("row_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("hits"),
                                                F.collect_set("item_id").alias("items")))
    # Hits in order of their starts: each adds its words beyond the furthest end so far.
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(F.array_sort("hits"), nothing, lambda done, hit: F.struct(
        F.greatest(hit["end"], done["end"]).alias("end"),
        (done["n"] + F.greatest(hit["end"] - F.greatest(hit["start"], done["end"]), F.lit(0))).alias("n")), lambda done: done["n"])
    hits = hits.select("row_id", "text_hash", covered.cast("long").alias("n_hit"), "items")
    return (seen.join(hits, _same_row(seen, hits), "left")
            .select(seen["row_id"].alias(id_column), seen["text_hash"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<bigint>")).alias("items"),
                    F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy"))


def is_contaminated(n_words: Column, n_hit: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` stands in a shared window."""
    return (n_hit > 0) & (share * n_hit >= n_words)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      **options) -> DataFrame:
    """The rows, with all their columns, that aren't contaminated; ``options`` as for :func:`find_passages`."""
    found = find_passages(documents, benchmark, id_column=id_column, text_column=text_column, **options)
    bad = _small(session.cut_lineage(found.where(is_contaminated(F.col("n_words"), F.col("n_hit")))
                                     .select(F.col(id_column).alias("row_id"), "text_hash").distinct()))
    return documents.join(bad, documents[id_column].eqNullSafe(bad["row_id"])
                          & (F.xxhash64(documents[text_column]) == bad["text_hash"]), "left_anti")
