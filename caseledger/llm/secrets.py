"""Find secrets by their form and by how random their characters are, with Spark functions only.

Three patterns find assigned, cloud and hexadecimal keys. Long runs of
identifier characters are also scored by two character Markov models, one of
random strings and one of ordinary identifiers, both trained from labelled
samples; a run is a secret when their log-likelihood ratio favours random by
enough for each pair of successive characters, so that a long path does not
add up to a secret.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.llm.tokens import let

#: Characters the models know, in the order of their numbers.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
#: Matches are placed in blocks of this size, so that a text with very many takes little more than linear time.
_BLOCK = 512
#: Pairs that a character's general frequency weighs as much as.
_PRIOR = 10
_SPANS = "array<struct<start: bigint, number: int, end: bigint, kind: string>>"


@dataclass(frozen=True)
class Kind:
    """A kind of secret."""

    name: str
    #: Has one group, around the part that counts.
    pattern: str
    #: Characters that the part must have.
    least: int
    #: Found in every text that holds such a secret; quick to search for.
    hint: str


KINDS = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6,
         r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""),
    Kind("access", r"(AKIA[A-Z0-9]{16,})", 20, r"AKIA[A-Z0-9]{16}"),
    Kind("hex", r"([0-9a-f]{24,})", 24, r"[0-9a-f]{24}"),
)
#: What the models judge.
RANDOM = Kind("random", r"([A-Za-z0-9+/_-]{20,})", 20, r"[A-Za-z0-9+/_-]{20}")


def _pieces(text: Column, kind: Kind, is_secret) -> Column:
    """The text as an array of (gap, match, secret); the last match is empty. ``is_secret`` judges parts of enough characters."""
    whole = F.lit(rf"(?s)(.*?)(?:({kind.pattern})|\z)")
    gap, match, part = (F.regexp_extract_all(text, whole, F.lit(i)) for i in (1, 2, 3))
    return F.transform(F.arrays_zip(gap.alias("gap"), match.alias("match"), part.alias("part")), lambda p: F.struct(
        p["gap"].alias("gap"), p["match"].alias("match"),
        F.when(F.length(p["part"]) >= kind.least, is_secret(p["part"])).otherwise(False).alias("secret")))


def _length(piece: Column) -> Column:
    return F.length(piece["gap"]) + F.length(piece["match"])


def _spans(text: Column, kind: Kind, number: int, is_secret) -> Column:
    """Where a kind's secrets stand, in code points."""
    def in_block(block: Column, start: Column) -> Column:
        nothing = F.struct(start.alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.aggregate(block, nothing, with_piece, lambda done: done["spans"])

    def with_piece(done: Column, piece: Column) -> Column:
        end = done["at"] + _length(piece)
        span = F.struct((done["at"] + F.length(piece["gap"])).alias("start"), F.lit(number).alias("number"), end.alias("end"),
                        F.lit(kind.name).alias("kind"))
        return F.struct(end.alias("at"), F.when(piece["secret"], F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    def of_pieces(pieces: Column) -> Column:
        last = F.floor((F.size(pieces) - 1) / _BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(pieces, i * _BLOCK + 1, F.lit(_BLOCK)))
        return let(blocks, lambda b: F.flatten(F.zip_with(b, _starts(b), in_block)))

    return F.when(text.rlike(kind.hint), let(_pieces(text, kind, is_secret), of_pieces)).otherwise(F.array().cast(_SPANS))


def _starts(blocks: Column) -> Column:
    """Where each block of pieces starts in the text."""
    zero = F.lit(0).cast("bigint")
    size = lambda block: F.aggregate(block, zero, lambda n, piece: n + _length(piece))
    return F.aggregate(F.slice(blocks, 1, F.size(blocks) - 1), F.array(zero),
                       lambda at, block: F.concat(at, F.array(F.element_at(at, -1) + size(block))))


def _pairs(text: Column) -> Column:
    """Numbers of successive character pairs; null where one is outside the alphabet."""
    n = len(ALPHABET)
    codes = F.transform(F.split(text, ""), lambda c: F.nullif(F.instr(F.lit(ALPHABET), c), F.lit(0)) - 1)
    return let(codes, lambda c: F.zip_with(F.slice(c, 1, F.greatest(F.size(c) - 1, F.lit(0))), F.slice(c, 2, 1 << 30),
                                           lambda a, b: a * n + b))


def train(samples: DataFrame) -> list[float]:
    """For each pair of successive characters, how much likelier (as a logarithm) it is in random strings.

    The unit is the mean over the pairs of the random samples, so that a limit means
    the same after few samples, which tell less, as after many.

    ``samples`` has ``text`` and a boolean ``random``. Where few pairs were seen,
    the second character's own frequency decides; null and characters outside
    the alphabet add nothing.
    """
    n = len(ALPHABET)
    pairs = samples.where("text is not null and random is not null").select("random", F.explode(_pairs(F.col("text"))).alias("pair"))
    # At most twice the pairs of the alphabet.
    counts = {(r[0], r[1]): r[2] for r in pairs.where("pair is not null").groupBy("random", "pair").count().collect()}

    def chances(random: bool) -> list[float]:
        rows = [[counts.get((random, a * n + b), 0) for b in range(n)] for a in range(n)]
        total = sum(map(sum, rows))
        alone = [(sum(row[b] for row in rows) + 1) / (total + n) for b in range(n)]
        return [(c + _PRIOR * alone[b]) / (sum(row) + _PRIOR) for row in rows for b, c in enumerate(row)]

    odds = [math.log(r / o) for r, o in zip(chances(True), chances(False))]
    seen = sum(count for (random, _), count in counts.items() if random)
    mean = sum(count * odds[pair] for (random, pair), count in counts.items() if random) / max(seen, 1)
    return [x / mean for x in odds] if mean > 0 else odds


def labelled_words(documents: DataFrame, sample_documents: int = 1000, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Training samples: ordinary runs of a bounded number of documents, and digests of them as random strings.

    Ordinary are the runs of the characters that the models judge, with all
    their slashes and digits, but for those with the form of a key. As prose
    has few paths, dates, code names, acronyms, identifiers and long numbers, each
    run is also shown as part of some. Keys in hexadecimal digits have a pattern of
    their own, so they need no random sample.
    The documents are those whose ids have the smallest hashes, so the sample
    is the same in every run.
    """
    chosen = documents.select(F.col(id_column).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(sample_documents)
    texts = documents.join(F.broadcast(chosen), documents[id_column].eqNullSafe(chosen["id"]), "left_semi")
    word = texts.select(F.explode(F.regexp_extract_all(F.coalesce(text_column, F.lit("")), F.lit("([A-Za-z0-9+/_-]{4,})"), F.lit(1))).alias("word")).distinct()
    # Keys would teach the wrong label.
    word = word.where(~F.col("word").rlike(f"{KINDS[1].hint}|{KINDS[2].hint}"))
    digest = F.unhex(F.sha2("word", 256))
    day = F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), F.pmod(F.xxhash64("word"), F.lit(12000)).cast("int")), "/yyyy/MM/dd/")
    in_path = F.concat(F.lit("/"), "word", day, F.lower("word"), F.lit("-"), "word", F.lit("_"), "word", F.lit("/"))
    in_code = F.concat(F.lower("word"), F.initcap("word"), F.initcap("word"))
    start = F.upper(F.substring("word", 1, 4))
    in_class = F.concat(start, F.initcap("word"), F.initcap("word"))
    acronyms = F.concat_ws("/", start, F.upper(F.substring("word", 2, 3)), F.upper("word"), start)
    identifier = F.regexp_replace(F.md5("word"), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    number = F.abs(F.xxhash64("word")).cast("string")
    ordinary = [F.col("word"), in_path, in_code, in_class, acronyms, identifier, number]
    return word.select(F.explode(F.array(
        *[F.struct(text.alias("text"), F.lit(False).alias("random")) for text in ordinary],
        F.struct(F.rtrim(F.base64(digest), F.lit("=")).alias("text"), F.lit(True).alias("random")))).alias("s")).select("s.*")


def log_odds(text: Column, model: list[float]) -> Column:
    """The log-likelihood ratio of a text under the two models; positive when it looks random."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    return F.aggregate(_pairs(text), F.lit(0.0), lambda total, pair: total + F.coalesce(F.get(table, pair), F.lit(0.0)))


def _judges(model: list[float], least_log_odds: float):
    by_form = [(kind, lambda part: F.lit(True)) for kind in KINDS]
    # A key that has the form of another kind is reported as that kind.
    return [*by_form, (RANDOM, lambda part: ~part.rlike(f"{KINDS[1].hint}|{KINDS[2].hint}") & (log_odds(part, model) >= least_log_odds * (F.length(part) - 1)))]


def find_secrets(documents: DataFrame, model: list[float], least_log_odds: float = 1 / 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Each row's id and ``secrets``: array of (start, number, end, kind), by start and then kind.

    ``least_log_odds`` is for each pair of characters of a run; random strings have 1 on average.
    Places count code points from 0 and exclude the end. A random run inside an
    assignment is listed as both. A null or empty text has none. Repeated rows
    come back each; other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = [_spans(text, kind, i, judge) for i, (kind, judge) in enumerate(_judges(model, least_log_odds))]
    return documents.select(id_column, F.array_sort(F.concat(*found)).alias("secrets"))


def redact(documents: DataFrame, model: list[float], least_log_odds: float = 1 / 3, text_column: str = "text",
           mask: str = "[REDACTED]") -> DataFrame:
    """The rows, with all their columns, where ``mask`` stands in the text for every secret."""
    text = F.col(text_column)
    for kind, judge in _judges(model, least_log_odds):
        joined = F.array_join(F.transform(_pieces(text, kind, judge), lambda p: F.concat(
            p["gap"], F.when(p["secret"], F.lit(mask)).otherwise(p["match"]))), "")
        text = F.when(text.rlike(kind.hint), joined).otherwise(text)
        documents = documents.withColumn(text_column, text)
        text = F.col(text_column)
    return documents
