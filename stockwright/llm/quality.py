"""Rule-based document quality: repetition limits and distance from the language's usual make-up.

Each document gives two histograms: characters by class, and words by common
function word. The summed histograms of all documents of a language are the
reference of that language. A document is kept when the Jensen-Shannon
distance of both histograms to the reference stays below a limit. Histograms
of short texts are noisy, so each has a least size below which it isn't judged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .columns import let, split_words

WORD_GAP = r"[ \t-\r]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Rarer classes of characters; white space is counted with the words, and the rest are mostly small letters.
CHARACTER_CLASSES = {"upper": r"\p{Lu}", "digit": "[0-9]", "stop": r"[.,;:?'\"()-]", "sign": r"[!#$%&*+/<=>@\[\\\]^_`{|}~]"}

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that it for with "
    "der die das und ist nicht mit den von zu "
    "le les des et une est pour dans que pas "
    "el los las y en es por con para no"
).split()

MAX_CHARACTER_DISTANCE = 0.19
MAX_WORD_DISTANCE = 0.5
MIN_CHARACTERS = 200
MIN_COMMON_WORDS_TEXT = 100


def _matches(text: Column, pattern: str) -> Column:
    """How often a one-character pattern occurs in ``text``."""
    return F.size(F.split(text, pattern, -1)) - 1


_PLACE = (1 << 31) - 1  # no array is longer


def with_place(hashed: Column, place: Column) -> Column:
    """32 bits of a hash followed by 31 bits of a place in an array."""
    return hashed.bitwiseAND(F.lit((1 << 63) - 1 - _PLACE)).bitwiseOR(place.cast("long"))


def place_of(placed: Column) -> Column:
    return placed.bitwiseAND(F.lit(_PLACE).cast("long")).cast("int")


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more.

    Windows are sorted by hash and place, so that equal windows stand side by
    side. The few with a close neighbour are then compared word by word.
    """

    def close(ordered: Column) -> Column:
        pairs = F.zip_with(
            F.slice(ordered, 1, F.greatest(F.size(ordered) - 1, F.lit(0))),
            F.slice(ordered, 2, F.size(ordered)),
            lambda p, q: F.when(q - p <= _PLACE, F.array(p, q)),
        )
        return F.array_distinct(F.flatten(F.array_compact(pairs)))

    def equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: (x.window == F.get(ordered, i + 1).window) | (x.window == F.get(ordered, i - 1).window),
        )

    hashed = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: with_place(F.xxhash64(w, words[i + 1], words[i + 2]), i),
    )
    places = F.transform(let(F.sort_array(hashed), close), place_of)
    whole = F.transform(places, lambda i: F.struct(F.slice(words, i + 1, 3).alias("window"), i.alias("place")))
    starts = F.sort_array(F.transform(let(F.sort_array(whole), equal), lambda x: x.place))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, p: F.struct((a.n + F.least(p - a.last, F.lit(3))).alias("n"), p.alias("last")),
        lambda a: a.n,
    )


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
    return let(total, lambda t: F.transform(counts, lambda n: F.when(t > 0, n / t).otherwise(0.0)))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "common_words")


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, symbols and repetitions, and both histograms; a null text counts as empty.

    Columns already named so are replaced.
    """
    docs = docs.drop(*MEASURES)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    common = F.filter("_words", lambda w: w.isin(COMMON_WORDS))
    counted = docs.withColumn("_words", split_words(text, WORD_GAP)).select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _matches(text, SYMBOL).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.array(*[_matches(text, p) for p in CHARACTER_CLASSES.values()]).alias("_classes"),
        let(common, lambda c: F.array(F.size(c), *[F.size(c) - F.size(F.array_remove(c, w)) for w in COMMON_WORDS])).alias("_common"),
    )
    rest = F.col("word_chars").cast("int") - F.aggregate("_classes", F.lit(0), lambda a, n: a + n)
    spaces = F.char_length(text) - F.col("word_chars").cast("int")
    other_words = F.col("n_words").cast("int") - F.col("_common")[0]
    return counted.select(
        *[c for c in counted.columns if not c.startswith("_")],
        _shares(F.concat("_classes", F.array(spaces, rest))).alias("characters"),
        _shares(F.concat(F.array(other_words), F.slice("_common", 2, len(COMMON_WORDS)))).alias("common_words"),
    )


def jensen_shannon(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance (base 2, so from 0 to 1) of two histograms given as shares."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    divergence = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda a, v: a + v)
    return F.sqrt(F.greatest(divergence / 2, F.lit(0.0)))


def language_references(measured: DataFrame) -> DataFrame:
    """The usual histograms of each language; documents without a language are one group.

    Each share is the median over the language's documents, so that junk
    doesn't shift it.
    """

    def usual(column: str, size: int) -> Column:
        return F.array(*[F.percentile_approx(F.col(column)[i], 0.5, 1000) for i in range(size)])

    filled = measured.filter(F.col("n_words") >= MIN_WORDS)
    found = filled.groupBy(F.col("lang").alias("reference_lang")).agg(
        usual("characters", len(CHARACTER_CLASSES) + 2).alias("characters"),
        usual("common_words", len(COMMON_WORDS) + 1).alias("common_words"),
    )
    return found.select(
        "reference_lang",
        _shares(F.col("characters")).alias("reference_characters"),
        _shares(F.col("common_words")).alias("reference_common_words"),
    )


def judge(docs: DataFrame, spark: SparkSession) -> DataFrame:
    """``docs`` (``text``, ``lang``) with their measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words, or with more than half
    of their words in repeated three-word windows. The others are kept when
    both histograms are close to the reference of their ``lang``; a text below
    a histogram's least size passes that comparison. Null texts count as
    empty, repeated rows are judged alike, and an empty table gives no rows.
    The measures are written once to the shared folder, because both the
    references and the verdicts need them.
    """
    folder = new_run_dir(spark, "quality")
    text_measures(docs).drop("text").write.parquet(folder)
    measured = spark.read.parquet(folder)
    references = language_references(measured)
    compared = measured.join(references, measured["lang"].eqNullSafe(references["reference_lang"]), "left").withColumns(
        {
            "character_distance": jensen_shannon(F.col("characters"), F.col("reference_characters")),
            "word_distance": jensen_shannon(F.col("common_words"), F.col("reference_common_words")),
        }
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    usual = ((F.col("word_chars") < MIN_CHARACTERS) | (F.col("character_distance") <= MAX_CHARACTER_DISTANCE)) & (
        (F.col("n_words") < MIN_COMMON_WORDS_TEXT) | (F.col("word_distance") <= MAX_WORD_DISTANCE)
    )
    return compared.withColumns({"base_failed": base_failed, "kept": ~base_failed & F.coalesce(usual, F.lit(True))})


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is kept."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    return judge(docs, spark).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance",
    )
