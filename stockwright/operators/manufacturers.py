"""Manufacturer names: comparison keys, the canonical list, resolution and learning.

Resolution tiers, all on the comparison key: alias (score 1), exact canonical
name (score 1), an optional fuzzy tier, else the trimmed input becomes a new
canonical name (score 0). The alias and canonical tables are fixed-size
dictionaries, so rows are resolved in place by broadcast joins with no
shuffle of the rows themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dictionaries import MANUFACTURER_FLOOR
from ..functions.text import is_blank, manufacturer_key, trim_ws
from ..session import bounded_broadcast
from .fuzzy import best_label
from .ids import global_rank


def canonical_manufacturers(names: DataFrame) -> DataFrame:
    """One row per comparison key: the listed name with the lowest ``ord``."""
    keyed = names.withColumn("key", manufacturer_key("name"))
    best = keyed.groupBy("key").agg(F.min(F.struct("ord", "name", "source")).alias("m"))
    return best.select("key", F.col("m.name").alias("name"), F.col("m.ord").alias("ord"), F.col("m.source").alias("source"))


def alias_table(aliases: DataFrame) -> DataFrame:
    """Alias comparison key -> canonical; a key shared by several aliases takes the smallest alias."""
    keyed = aliases.withColumn("key", manufacturer_key("alias"))
    best = keyed.groupBy("key").agg(F.min(F.struct("alias", "canonical")).alias("a"))
    return best.select("key", F.col("a.canonical").alias("canonical"))


@dataclass
class MakerDictionary:
    """Canonical names and aliases, each with a proven row bound for broadcasting."""

    canonical: DataFrame
    aliases: DataFrame
    canonical_rows: int
    alias_rows: int
    fuzzy: bool = False
    floor: float = MANUFACTURER_FLOOR


def maker_dictionary(names: DataFrame, aliases: DataFrame, names_rows: int, alias_rows: int, fuzzy: bool = False) -> MakerDictionary:
    return MakerDictionary(canonical_manufacturers(names), alias_table(aliases), names_rows, alias_rows, fuzzy)


def resolve_column(df: DataFrame, raw: str, dic: MakerDictionary, prefix: str = "") -> DataFrame:
    """Add ``{prefix}canonical``, ``score``, ``matched_on``, ``is_new`` and ``maker_key`` for column ``raw``.

    ``maker_key`` is the comparison key of the canonical name, null for a blank input.
    """
    k = f"{prefix}_mk_in"
    a = dic.aliases.select(F.col("key").alias(k), F.col("canonical").alias(f"{prefix}_alias_canon"))
    c = dic.canonical.select(F.col("key").alias(k), F.col("name").alias(f"{prefix}_exact_canon"))
    out = df.withColumn(k, F.when(~is_blank(raw), manufacturer_key(raw)))
    out = out.join(bounded_broadcast(a, dic.alias_rows), k, "left")
    out = out.join(bounded_broadcast(c, dic.canonical_rows), k, "left")
    alias_c, exact_c = F.col(f"{prefix}_alias_canon"), F.col(f"{prefix}_exact_canon")
    blank = F.col(k).isNull()
    fuzzy_c = None
    if dic.fuzzy:
        unresolved = out.where(~blank & alias_c.isNull() & exact_c.isNull()).select(F.col(k).alias("probe")).distinct()
        fm = fuzzy_manufacturers(unresolved, dic).select(F.col("probe").alias(k), F.col("name").alias(f"{prefix}_fuzzy_canon"), F.col("score").alias(f"{prefix}_fuzzy_score"))
        out = out.join(fm, k, "left")
        fuzzy_c = F.col(f"{prefix}_fuzzy_canon")
    canonical = F.when(blank, F.lit(None).cast("string")).when(alias_c.isNotNull(), alias_c).when(exact_c.isNotNull(), exact_c)
    score = F.when(blank, F.lit(None).cast("double")).when(alias_c.isNotNull() | exact_c.isNotNull(), F.lit(1.0))
    matched = F.when(blank, F.lit(None).cast("string")).when(alias_c.isNotNull(), F.lit("alias")).when(exact_c.isNotNull(), F.lit("exact"))
    if fuzzy_c is not None:
        canonical = canonical.when(fuzzy_c.isNotNull(), fuzzy_c)
        score = score.when(fuzzy_c.isNotNull(), F.col(f"{prefix}_fuzzy_score"))
        matched = matched.when(fuzzy_c.isNotNull(), F.lit("fuzzy"))
    canonical = canonical.otherwise(trim_ws(raw))
    score = score.otherwise(F.lit(0.0))
    matched = matched.otherwise(F.lit("new"))
    out = out.withColumn(f"{prefix}canonical", canonical)
    out = out.withColumn(f"{prefix}score", score).withColumn(f"{prefix}matched_on", matched)
    out = out.withColumn(f"{prefix}is_new", ~blank & (F.col(f"{prefix}matched_on") == "new"))
    out = out.withColumn(f"{prefix}maker_key", manufacturer_key(F.col(f"{prefix}canonical")))
    drop = [k, f"{prefix}_alias_canon", f"{prefix}_exact_canon"]
    if fuzzy_c is not None:
        drop += [f"{prefix}_fuzzy_canon", f"{prefix}_fuzzy_score"]
    return out.drop(*drop)


def fuzzy_manufacturers(probes: DataFrame, dic: MakerDictionary) -> DataFrame:
    """Closest canonical name per probe key (``probe`` column), if it reaches the floor."""
    labels = dic.canonical.select(F.col("key").alias("label"), "ord", "name")
    best = best_label(
        probes.select("probe", F.col("probe").alias("grp")),
        labels,
        dic.floor,
        group_cols=["grp"],
        label_order=["ord"],
        payload=["name"],
        labels_broadcast=dic.canonical_rows <= 200_000,
    )
    return best.select(F.col("grp").alias("probe"), "name", "score")


def resolve_spellings(raws: DataFrame, dic: MakerDictionary) -> DataFrame:
    """Resolution of each distinct spelling in column ``raw``."""
    out = resolve_column(raws.select("raw").distinct(), "raw", dic)
    return out.select("raw", "canonical", "score", "matched_on", "is_new")


def manufacturer_key_report(raws: DataFrame) -> DataFrame:
    return raws.select("raw").distinct().select("raw", manufacturer_key("raw").alias("key"))


def learn_manufacturers(rows: DataFrame, names: DataFrame, dic: MakerDictionary) -> DataFrame:
    """The maker list grown by manufacturers first seen in feed rows.

    A spelling whose key resolves as new adds one ``learned`` row per key,
    spelled as on its row with the lowest ``(file_key, row_index)``. New names
    are numbered after the greatest existing ``ord`` in that order.
    """
    r = resolve_column(rows.select("file_key", "row_index", "manufacturer"), "manufacturer", dic)
    new = r.where(F.col("is_new"))
    first = new.groupBy("maker_key").agg(F.min(F.struct("file_key", "row_index", "canonical")).alias("f"))
    ranked = first.select(F.col("f.file_key").alias("fk"), F.col("f.row_index").alias("ri"), F.col("f.canonical").alias("name"))
    ranked = global_rank(ranked, ["fk", "ri"], "rank")
    base = names.agg(F.coalesce(F.max("ord"), F.lit(0))).scalar()
    learned = ranked.select((base + F.col("rank")).cast("long").alias("ord"), "name", F.lit("learned").alias("source"))
    return names.select("ord", "name", "source").unionByName(learned)


def maker_key_of(c: Column | str) -> Column:
    return manufacturer_key(c)


# Reference SQL (DuckDB, tables as views by name) used by the tests.
def _canonical_sql() -> str:
    from ..functions.text import MANUFACTURER_KEY_SQL_EXPR

    key = MANUFACTURER_KEY_SQL_EXPR.format(c="name")
    return f"""
SELECT key, arg_min(name, ord) AS name, min(ord) AS ord, arg_min(source, ord) AS source
FROM (SELECT {key} AS key, name, ord, source FROM maker_names) GROUP BY key
"""


CANONICAL_MANUFACTURERS_SQL = _canonical_sql()


def resolve_spellings_sql(raws_sql: str) -> str:
    """Reference SQL resolving the ``raw`` column of ``raws_sql`` by alias, then exact key, else as new."""
    from ..functions.text import sql_manufacturer_key, sql_trim_ws

    blank = f"(r.raw IS NULL OR {sql_trim_ws('r.raw')} = '')"
    return f"""
WITH aliases AS (
    SELECT {sql_manufacturer_key('alias')} AS key, arg_min(canonical, alias) AS canonical FROM maker_aliases GROUP BY 1
), canon AS (
    SELECT {sql_manufacturer_key('name')} AS key, arg_min(name, ord) AS name FROM maker_names GROUP BY 1
), r AS ({raws_sql})
SELECT r.raw,
       CASE WHEN {blank} THEN NULL ELSE coalesce(a.canonical, c.name, {sql_trim_ws('r.raw')}) END AS canonical,
       CASE WHEN {blank} THEN NULL WHEN a.canonical IS NOT NULL OR c.name IS NOT NULL THEN 1.0 ELSE 0.0 END AS score,
       CASE WHEN {blank} THEN NULL WHEN a.canonical IS NOT NULL THEN 'alias' WHEN c.name IS NOT NULL THEN 'exact' ELSE 'new' END AS matched_on,
       NOT {blank} AND a.canonical IS NULL AND c.name IS NULL AS is_new
FROM r
LEFT JOIN aliases a ON a.key = {sql_manufacturer_key('r.raw')}
LEFT JOIN canon c ON c.key = {sql_manufacturer_key('r.raw')}
"""


def _spellings_sql() -> str:
    from ..sources.catalog import READ_CATALOG_SQL
    from ..sources.feed import READY_FEED_FIELDS_SQL

    return f"""
SELECT manufacturer AS raw FROM ({READY_FEED_FIELDS_SQL})
UNION SELECT manufacturer FROM ({READ_CATALOG_SQL})
"""


RESOLVE_MANUFACTURER_SQL = resolve_spellings_sql(_spellings_sql())


def _manufacturer_key_sql() -> str:
    from ..functions.text import sql_manufacturer_key

    return f"""
WITH raws AS (
    {_spellings_sql()}
    UNION SELECT name FROM maker_names UNION SELECT alias FROM maker_aliases UNION SELECT canonical FROM maker_aliases
)
SELECT raw, {sql_manufacturer_key('raw')} AS key FROM raws WHERE raw IS NOT NULL
"""


MANUFACTURER_KEY_SQL = _manufacturer_key_sql()


def _learn_sql() -> str:
    from ..functions.text import sql_manufacturer_key
    from ..sources.feed import READY_FEED_FIELDS_SQL

    rows = f"SELECT file_key, row_index, manufacturer AS raw FROM ({READY_FEED_FIELDS_SQL})"
    res = resolve_spellings_sql(f"SELECT DISTINCT raw FROM ({rows})")
    return f"""
WITH res AS ({res}),
rows AS ({rows}),
new AS (
    SELECT {sql_manufacturer_key('res.canonical')} AS key, rows.file_key, rows.row_index, res.canonical
    FROM rows JOIN res ON rows.raw = res.raw WHERE res.is_new
), firsts AS (
    SELECT key, arg_min(canonical, (file_key, row_index)) AS name, min((file_key, row_index)) AS f FROM new GROUP BY key
)
SELECT ord, name, source FROM maker_names
UNION ALL
SELECT (SELECT coalesce(max(ord), 0) FROM maker_names) + row_number() OVER (ORDER BY f) AS ord, name, 'learned' FROM firsts
"""


LEARN_MANUFACTURERS_SQL = _learn_sql()


def _fuzzy_sql() -> str:
    from ..functions.dictionaries import MANUFACTURER_FLOOR
    from ..functions.text import sql_manufacturer_key

    res = resolve_spellings_sql(_spellings_sql())
    return f"""
WITH probes AS (SELECT DISTINCT {sql_manufacturer_key('raw')} AS probe FROM ({res}) WHERE matched_on = 'new'),
labels AS (
    SELECT {sql_manufacturer_key('name')} AS label, min(ord) AS ord, arg_min(name, ord) AS name FROM maker_names GROUP BY 1
), scored AS (
    SELECT p.probe, l.name, l.ord, 1.0 - levenshtein(p.probe, l.label) / greatest(length(p.probe), length(l.label)) AS score
    FROM probes p, labels l WHERE p.probe <> '' AND l.label <> ''
), ranked AS (SELECT *, row_number() OVER (PARTITION BY probe ORDER BY score DESC, ord) AS rn FROM scored)
SELECT probe, name, score FROM ranked WHERE rn = 1 AND score >= {MANUFACTURER_FLOOR} - 1e-12
"""


FUZZY_MATCH_SQL = _fuzzy_sql()
