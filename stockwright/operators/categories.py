"""Vendor category text -> taxonomy path, store category, slug and category ids.

Category dictionaries (taxonomy rows and the store tree) are small and fixed,
while vendor texts grow with the feed. Every resolver therefore works on the
*distinct* texts (a partial/final aggregate over the rows) and the result is
joined back by text; the dictionaries themselves are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dictionaries import STORE_FLOOR, TAXONOMY_FLOOR
from ..functions.text import (
    category_name_store,
    category_name_taxonomy,
    file_slug,
    join_path,
    nonempty,
    split_path,
    store_slug,
    trim_ws,
)
from ..session import bounded_broadcast, cut_lineage
from ..sources.feed import CATEGORY_COLUMNS
from .fuzzy import best_label
from .ids import global_rank

LEVELS = ("main", "sub", "sub2")
MAX_WALK = 10


def attr(attrs: Column | str, key: str) -> Column:
    """Value of the attr with ``key`` (keys are unique per row), null when absent."""
    a = F.col(attrs) if isinstance(attrs, str) else attrs
    return F.get(F.filter(a, lambda e: e["key"] == key), 0)["value"]


def vendor_category(rows: DataFrame) -> Column:
    """Category text of a feed row.

    The non-empty hierarchy columns joined by ' > ', else the category field,
    else the product_category column; values untrimmed, null when none. Columns
    that ``rows`` has beside ``attrs`` are read there.
    """
    main, sub, sub2, product = (F.col(k) if k in rows.columns else attr("attrs", k) for k in CATEGORY_COLUMNS)
    levels = [nonempty(c) for c in (main, sub, sub2)]
    joined = F.concat_ws(" > ", *levels)
    return (
        F.when(joined != "", joined)
        .when(nonempty(F.col("category")).isNotNull(), F.col("category"))
        .otherwise(nonempty(product))
    )


def taxonomy_candidates(taxonomy: DataFrame) -> DataFrame:
    """Each taxonomy row gives one candidate per non-empty level, carrying the row's path."""
    entries = F.array(
        *[
            F.struct(F.lit(lvl).alias("level"), F.lit(i).alias("level_rank"), F.col(f"{lvl}_norm").alias("label"), F.col(lvl).alias("cell"))
            for i, lvl in enumerate(LEVELS)
        ]
    )
    exploded = taxonomy.select("ord", "main", "sub", "sub2", F.explode(entries).alias("e"))
    return exploded.where(F.col("e.cell") != "").select(
        "ord", F.col("e.level").alias("level"), F.col("e.level_rank").alias("level_rank"), F.col("e.label").alias("label"), "main", "sub", "sub2"
    )


def _probes(raws: DataFrame, normalize) -> DataFrame:
    # Whole text and every '>' segment; later segments win ties and the
    # whole text counts as the last one.
    segs = raws.select("raw", F.posexplode(F.split("raw", ">")).alias("seg_rank", "seg"))
    segs = segs.select("raw", F.col("seg_rank").cast("int").alias("probe_rank"), normalize(F.col("seg")).alias("probe"))
    whole = raws.select("raw", F.size(F.split("raw", ">")).cast("int").alias("probe_rank"), normalize(F.col("raw")).alias("probe"))
    return segs.unionByName(whole).where(F.col("probe") != "")


def resolve_category_taxonomy(raws: DataFrame, candidates: DataFrame, candidate_rows: int | None, floor: float = TAXONOMY_FLOOR) -> DataFrame:
    """Best taxonomy candidate of each distinct ``raw`` text, with the matched row's whole path."""
    probes = _probes(raws, category_name_taxonomy)
    best = best_label(
        probes,
        candidates,
        floor,
        group_cols=["raw"],
        probe_rank="probe_rank",
        label_order=["ord", "level_rank"],
        payload=["main", "sub", "sub2", "level"],
        labels_broadcast=candidate_rows is not None and candidate_rows <= 200_000,
    )
    return best.select("raw", "main", "sub", "sub2", "score", F.col("level").alias("matched_on"))


def category_ancestors(tree: DataFrame, tree_rows: int | None, max_steps: int = MAX_WALK) -> DataFrame:
    """Top three names of each store category's path to the root.

    The walk stops at parent 0, a parent id that does not exist, a node
    already on the path, or after ``max_steps`` links.
    """
    nodes = tree.select("id", "name", "slug", "parent")
    look = bounded_broadcast(nodes.select(F.col("id").alias("n_id"), F.col("name").alias("n_name"), F.col("parent").alias("n_parent")), tree_rows)
    state = nodes.select(
        F.col("id").alias("leaf_id"),
        F.col("slug").alias("leaf_slug"),
        F.array(F.col("id")).alias("path_ids"),
        F.array(F.col("name")).alias("path_names"),
        F.col("parent").alias("next"),
    )
    for _ in range(max_steps):
        j = state.join(look, F.col("next") == F.col("n_id"), "left")
        go = F.col("n_id").isNotNull() & (F.col("next") != 0) & ~F.array_contains(F.col("path_ids"), F.col("next"))
        state = j.select(
            "leaf_id",
            "leaf_slug",
            F.when(go, F.concat("path_ids", F.array("n_id"))).otherwise(F.col("path_ids")).alias("path_ids"),
            F.when(go, F.concat("path_names", F.array("n_name"))).otherwise(F.col("path_names")).alias("path_names"),
            F.when(go, F.col("n_parent")).otherwise(F.lit(None).cast("long")).alias("next"),
        )
    top = F.reverse("path_names")
    return state.select(
        "leaf_id", "leaf_slug", F.get(top, 0).alias("main"), F.get(top, 1).alias("sub"), F.get(top, 2).alias("sub2"), F.size("path_ids").cast("int").alias("depth")
    )


def resolve_category_store(raws: DataFrame, tree: DataFrame, tree_rows: int | None, floor: float = STORE_FLOOR, ancestors: DataFrame | None = None) -> DataFrame:
    """Best store category of each distinct ``raw`` text, with its path, leaf id and slug."""
    labels = tree.select(F.col("id").alias("cat_id"), category_name_store("name").alias("label"))
    probes = _probes(raws, category_name_store)
    best = best_label(
        probes,
        labels,
        floor,
        group_cols=["raw"],
        probe_rank="probe_rank",
        label_order=["cat_id"],
        labels_broadcast=tree_rows is not None and tree_rows <= 200_000,
    )
    anc = ancestors if ancestors is not None else category_ancestors(tree, tree_rows)
    out = best.join(bounded_broadcast(anc, tree_rows), F.col("cat_id") == F.col("leaf_id"), "left")
    return out.select("raw", "main", "sub", "sub2", "score", "leaf_id", "leaf_slug")


def category_path(raws: DataFrame) -> DataFrame:
    """Literal parse of each text: up to three '>' pieces, score 1, deepest level matched."""
    parts = split_path("raw")
    out = raws.select("raw", parts.alias("_p"))
    n = F.size("_p")
    has = n > 0
    return out.select(
        "raw",
        F.get("_p", 0).alias("main"),
        F.get("_p", 1).alias("sub"),
        F.get("_p", 2).alias("sub2"),
        F.when(has, F.lit(1.0)).alias("score"),
        F.when(n == 1, F.lit("main")).when(n == 2, F.lit("sub")).when(n >= 3, F.lit("sub2")).alias("matched_on"),
        join_path(F.get("_p", 0), F.get("_p", 1), F.get("_p", 2)).alias("formatted"),
    )


def resolve_category(raws: DataFrame, store: DataFrame, taxonomy: DataFrame, literal: DataFrame) -> DataFrame:
    """Cascade per text: store match, else taxonomy match, else literal parse with a main level."""
    s = store.select("raw", F.struct(F.lit("store").alias("tier"), "main", "sub", "sub2", "score", "leaf_id").alias("s"))
    t = taxonomy.select("raw", F.struct(F.lit("taxonomy").alias("tier"), "main", "sub", "sub2", "score", F.lit(None).cast("long").alias("leaf_id")).alias("t"))
    lit = literal.where(F.col("main").isNotNull()).select(
        "raw", F.struct(F.lit("literal").alias("tier"), "main", "sub", "sub2", "score", F.lit(None).cast("long").alias("leaf_id")).alias("l")
    )
    j = raws.join(s, "raw", "left").join(t, "raw", "left").join(lit, "raw", "left")
    r = F.coalesce(F.col("s"), F.col("t"), F.col("l"))
    return j.where(r.isNotNull()).select("raw", r["tier"].alias("tier"), r["main"].alias("main"), r["sub"].alias("sub"), r["sub2"].alias("sub2"), r["score"].alias("score"), r["leaf_id"].alias("leaf_id"))


def _raw_slug(c: Column) -> Column:
    s = F.regexp_replace(F.lower(c), r"[^a-z0-9]+", "-")
    s = F.regexp_replace(s, r"^-+|-+$", "")
    return F.when(s != "", s)


def leaf_slugs(raws: DataFrame, store: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """File slug grouping each distinct text (null included): store slug, else taxonomy deepest level, else last piece."""
    st = store.select(F.col("raw").alias("_st_raw"), F.col("leaf_slug").alias("_s"))
    tx = taxonomy.select(
        F.col("raw").alias("_tx_raw"), F.coalesce(nonempty(F.col("sub2")), nonempty(F.col("sub")), nonempty(F.col("main"))).alias("_deep")
    )
    j = raws.join(st, F.col("raw") == F.col("_st_raw"), "left")
    j = j.join(tx, F.col("raw") == F.col("_tx_raw"), "left")
    last = F.element_at(F.split(trim_ws(F.coalesce(F.col("raw"), F.lit(""))), ">"), -1)
    slug = F.coalesce(nonempty(F.col("_s")), _raw_slug(F.col("_deep")), _raw_slug(last), F.lit("unknown"))
    return j.select("raw", slug.alias("leaf_slug"))


def ensure_categories(paths: DataFrame, tree: DataFrame, tree_rows: int | None) -> tuple[DataFrame, DataFrame]:
    """Get or create the store categories of each ``(main, sub, sub2)`` path.

    Nodes are found level by level by ``(parent id, store slug of the name)``;
    missing ones are created once per key with ids above the greatest id.
    Returns ``(ids per path, grown tree)``.
    """
    all_paths = cut_lineage(paths.select("main", "sub", "sub2").distinct())
    p = all_paths.where(nonempty(F.col("main")).isNotNull())
    nodes = tree.select("id", "name", "slug", "parent")
    created_all = None
    for level, parent_col, cond in (
        ("main", None, F.lit(True)),
        ("sub", "main_id", nonempty(F.col("sub")).isNotNull()),
        ("sub2", "sub_id", nonempty(F.col("sub")).isNotNull() & nonempty(F.col("sub2")).isNotNull()),
    ):
        parent = F.lit(0).cast("long") if parent_col is None else F.col(parent_col)
        want = p.where(cond).select(parent.alias("k_parent"), store_slug(F.col(level)).alias("k_slug"), F.col(level).alias("k_name"))
        existing = nodes if created_all is None else nodes.unionByName(created_all)
        found = existing.groupBy(F.col("parent").alias("k_parent"), F.col("slug").alias("k_slug")).agg(F.min("id").alias("k_id"))
        keys = want.groupBy("k_parent", "k_slug").agg(F.min("k_name").alias("k_name"))
        missing = keys.join(found, ["k_parent", "k_slug"], "left_anti")
        top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m"))
        ranked = global_rank(missing, ["k_parent", "k_slug"])
        new_nodes = ranked.select(
            (F.col("rank") + top.scalar()).cast("long").alias("id"), F.col("k_name").alias("name"), F.col("k_slug").alias("slug"), F.col("k_parent").alias("parent")
        )
        new_nodes = cut_lineage(new_nodes)
        created_all = new_nodes if created_all is None else cut_lineage(created_all.unionByName(new_nodes))
        resolved = found.unionByName(new_nodes.select(F.col("parent").alias("k_parent"), F.col("slug").alias("k_slug"), F.col("id").alias("k_id")))
        p = p.withColumn("_k_parent", F.when(cond, parent)).withColumn("_k_slug", F.when(cond, store_slug(F.col(level))))
        p = p.join(resolved, (F.col("_k_parent") == F.col("k_parent")) & (F.col("_k_slug") == F.col("k_slug")), "left")
        p = cut_lineage(p.withColumnRenamed("k_id", f"{level}_id").drop("k_parent", "k_slug", "_k_parent", "_k_slug"))
    found_ids = p.select(
        F.col("main").alias("_m"), F.col("sub").alias("_s"), F.col("sub2").alias("_s2"), "main_id", "sub_id", "sub2_id"
    )
    # Paths without a main level get no ids but keep their row.
    key = F.col("main").eqNullSafe(F.col("_m")) & F.col("sub").eqNullSafe(F.col("_s")) & F.col("sub2").eqNullSafe(F.col("_s2"))
    ids = all_paths.join(found_ids, key, "left").select("main", "sub", "sub2", "main_id", "sub_id", "sub2_id")
    grown = nodes.unionByName(created_all)
    return ids, grown


def read_taxonomy_candidates(tables) -> tuple[DataFrame, int]:
    """Taxonomy candidates of a table set, with their row bound (three per taxonomy row)."""
    from ..sources.catalog import read_taxonomy

    return taxonomy_candidates(read_taxonomy(tables["taxonomy_rows"])), 3 * tables.bound("taxonomy_rows")


# Reference SQL (DuckDB, tables as views by name) used by the tests: the
# walk up the tree as a recursive query.
CATEGORY_ANCESTORS_SQL = """
WITH RECURSIVE walk(leaf_id, leaf_slug, node_id, parent, names, visited, steps) AS (
    SELECT id, slug, id, parent, [name], [id], 0 FROM store_categories
    UNION ALL
    SELECT w.leaf_id, w.leaf_slug, c.id, c.parent, list_append(w.names, c.name), list_append(w.visited, c.id), w.steps + 1
    FROM walk w JOIN store_categories c ON c.id = w.parent
    WHERE w.parent <> 0 AND NOT list_contains(w.visited, c.id) AND w.steps < 10
), last AS (
    SELECT leaf_id, leaf_slug, arg_max(names, steps) AS names FROM walk GROUP BY leaf_id, leaf_slug
)
SELECT leaf_id, leaf_slug, list_reverse(names)[1] AS main, list_reverse(names)[2] AS sub, list_reverse(names)[3] AS sub2,
       CAST(len(names) AS INTEGER) AS depth
FROM last
"""


def _best_sql(probes_sql: str, labels_sql: str, floor: float, order: str) -> str:
    """Best label per ``raw``: highest score, later probe, then ``order`` of the labels; kept at ``floor``."""
    return f"""
WITH p AS ({probes_sql}), l AS ({labels_sql}),
scored AS (
    SELECT p.raw, p.probe_rank, l.*, 1.0 - levenshtein(p.probe, l.label) / greatest(length(p.probe), length(l.label)) AS score
    FROM p, l WHERE p.probe <> '' AND l.label <> ''
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY raw ORDER BY score DESC, probe_rank DESC, {order}) AS rn FROM scored
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1 AND score >= {floor} - 1e-12
"""


def _probes_sql(texts_sql: str, normalize) -> str:
    return f"""
WITH t AS ({texts_sql}),
segs AS (SELECT raw, unnest(string_split(raw, '>')) AS seg, generate_subscripts(string_split(raw, '>'), 1) - 1 AS probe_rank FROM t)
SELECT raw, probe_rank, {normalize('seg')} AS probe FROM segs
UNION ALL SELECT raw, len(string_split(raw, '>')) AS probe_rank, {normalize('raw')} AS probe FROM t
"""


def taxonomy_resolution_sql(texts_sql: str) -> str:
    """Reference SQL of the taxonomy match of each ``raw`` text of ``texts_sql``."""
    from ..functions.dictionaries import TAXONOMY_FLOOR
    from ..functions.text import sql_category_name_taxonomy
    from ..sources.catalog import TAXONOMY_CANDIDATES_SQL

    labels = f"SELECT *, CASE level WHEN 'main' THEN 0 WHEN 'sub' THEN 1 ELSE 2 END AS level_rank FROM ({TAXONOMY_CANDIDATES_SQL})"
    best = _best_sql(_probes_sql(texts_sql, sql_category_name_taxonomy), labels, TAXONOMY_FLOOR, "ord, level_rank")
    return f"SELECT raw, main, sub, sub2, score, level AS matched_on FROM ({best})"


def store_resolution_sql(texts_sql: str) -> str:
    """Reference SQL of the store category match of each ``raw`` text of ``texts_sql``."""
    from ..functions.dictionaries import STORE_FLOOR
    from ..functions.text import sql_category_name_store

    labels = f"SELECT id AS cat_id, {sql_category_name_store('name')} AS label FROM store_categories"
    best = _best_sql(_probes_sql(texts_sql, sql_category_name_store), labels, STORE_FLOOR, "cat_id")
    return f"""
SELECT b.raw, a.main, a.sub, a.sub2, b.score, a.leaf_id, a.leaf_slug
FROM ({best}) b LEFT JOIN ({CATEGORY_ANCESTORS_SQL}) a ON a.leaf_id = b.cat_id
"""


def _vendor_texts_sql() -> str:
    from ..sources.feed import VENDOR_CATEGORY_SQL

    return f"SELECT DISTINCT vendor_category AS raw FROM ({VENDOR_CATEGORY_SQL}) WHERE vendor_category <> ''"


def _literal_sql(texts_sql: str) -> str:
    from ..functions.text import sql_trim_ws

    return f"""
WITH t AS ({texts_sql}),
parts AS (SELECT raw, list_filter(list_transform(string_split(raw, '>'), lambda x: {sql_trim_ws('x')}), lambda x: x <> '') AS p FROM t)
SELECT raw, p[1] AS main, p[2] AS sub, p[3] AS sub2, CASE WHEN len(p) > 0 THEN 1.0 END AS score,
       CASE WHEN len(p) = 1 THEN 'main' WHEN len(p) = 2 THEN 'sub' WHEN len(p) >= 3 THEN 'sub2' END AS matched_on,
       CASE WHEN len(p) > 0 THEN array_to_string(p[1:3], ' > ') END AS formatted
FROM parts
"""


def _resolve_category_sql() -> str:
    texts = _vendor_texts_sql()
    return f"""
WITH t AS ({texts}), s AS ({store_resolution_sql(texts)}), x AS ({taxonomy_resolution_sql(texts)}), l AS ({_literal_sql(texts)})
SELECT t.raw,
       CASE WHEN s.raw IS NOT NULL THEN 'store' WHEN x.raw IS NOT NULL THEN 'taxonomy' ELSE 'literal' END AS tier,
       CASE WHEN s.raw IS NOT NULL THEN s.main WHEN x.raw IS NOT NULL THEN x.main ELSE l.main END AS main,
       CASE WHEN s.raw IS NOT NULL THEN s.sub WHEN x.raw IS NOT NULL THEN x.sub ELSE l.sub END AS sub,
       CASE WHEN s.raw IS NOT NULL THEN s.sub2 WHEN x.raw IS NOT NULL THEN x.sub2 ELSE l.sub2 END AS sub2,
       CASE WHEN s.raw IS NOT NULL THEN s.score WHEN x.raw IS NOT NULL THEN x.score ELSE l.score END AS score,
       CASE WHEN s.raw IS NOT NULL THEN s.leaf_id END AS leaf_id
FROM t LEFT JOIN s ON s.raw = t.raw LEFT JOIN x ON x.raw = t.raw LEFT JOIN l ON l.raw = t.raw
WHERE s.raw IS NOT NULL OR x.raw IS NOT NULL OR l.main IS NOT NULL
"""


def leaf_slug_sql(texts_sql: str) -> str:
    """Reference SQL of the leaf slug of each ``raw`` text (null included)."""
    from ..functions.text import sql_trim_ws

    def slug(c: str) -> str:
        return f"nullif(regexp_replace(regexp_replace(lower({c}), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), '')"

    nonempty = f"SELECT raw FROM ({texts_sql}) WHERE raw <> ''"
    last = f"list_last(string_split({sql_trim_ws('coalesce(t.raw, chr(0))')}, '>'))".replace("chr(0)", "''")
    return f"""
WITH t AS ({texts_sql}), s AS ({store_resolution_sql(nonempty)}), x AS ({taxonomy_resolution_sql(nonempty)})
SELECT t.raw,
       coalesce(nullif(s.leaf_slug, ''), {slug("coalesce(nullif(x.sub2, ''), nullif(x.sub, ''), nullif(x.main, ''))")}, {slug(last)}, 'unknown') AS leaf_slug
FROM t LEFT JOIN s ON s.raw = t.raw LEFT JOIN x ON x.raw = t.raw
"""


# Reference SQL (DuckDB, tables as views by name) of the category resolvers, used by the tests.
RESOLVE_CATEGORY_TAXONOMY_SQL = taxonomy_resolution_sql(_vendor_texts_sql())
RESOLVE_CATEGORY_STORE_SQL = store_resolution_sql(_vendor_texts_sql())
RESOLVE_CATEGORY_SQL = _resolve_category_sql()


def _category_path_sql() -> str:
    from ..sources.feed import VENDOR_CATEGORY_SQL

    return _literal_sql(f"SELECT DISTINCT vendor_category AS raw FROM ({VENDOR_CATEGORY_SQL}) WHERE vendor_category IS NOT NULL")


def _leaf_slug_sql() -> str:
    from ..sources.feed import READY_FEED_FIELDS_SQL

    return leaf_slug_sql(f"SELECT DISTINCT category AS raw FROM ({READY_FEED_FIELDS_SQL})")


CATEGORY_PATH_SQL = _category_path_sql()
LEAF_SLUG_SQL = _leaf_slug_sql()


def _slugify_sql() -> str:
    from ..functions.text import SQL_WS, sql_trim_ws
    from ..sources.feed import VENDOR_CATEGORY_SQL

    return f"""
WITH raws AS (
    SELECT vendor_category AS raw FROM ({VENDOR_CATEGORY_SQL}) UNION SELECT name FROM store_categories
), s AS (
    SELECT raw, regexp_replace(regexp_replace(lower(raw), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS f,
           regexp_replace(regexp_replace(replace(lower({sql_trim_ws('raw')}), '/', ' '), '[^a-z0-9\\t\\n\\v\\f\\r \\p{{Z}}\\x{{FEFF}}-]', '', 'g'), '{SQL_WS}+', '-', 'g') AS st
    FROM raws WHERE raw IS NOT NULL
)
SELECT raw, CASE WHEN f = '' THEN 'unknown' ELSE f END AS file_slug, st AS store_slug FROM s
"""


SLUGIFY_SQL = _slugify_sql()


def _ensure_categories_sql() -> str:
    from ..functions.text import sql_store_slug

    def level(n: int, prev_tree: str, want: str) -> str:
        return f"""
w{n} AS ({want}),
f{n} AS (SELECT parent, slug, min(id) AS id FROM {prev_tree} GROUP BY parent, slug),
n{n} AS (
    SELECT w.parent, w.slug, (SELECT coalesce(max(id), 0) FROM {prev_tree}) + row_number() OVER (ORDER BY w.parent, w.slug) AS id
    FROM (SELECT DISTINCT parent, slug FROM w{n}) w LEFT JOIN f{n} f ON f.parent = w.parent AND f.slug = w.slug WHERE f.id IS NULL
),
r{n} AS (SELECT parent, slug, id FROM f{n} UNION ALL SELECT parent, slug, id FROM n{n}),
t{n} AS (SELECT id, slug, parent FROM {prev_tree} UNION ALL SELECT id, slug, parent FROM n{n})"""

    return f"""
WITH paths AS (SELECT DISTINCT main, sub, sub2 FROM ({RESOLVE_CATEGORY_TAXONOMY_SQL})),
p AS (SELECT * FROM paths WHERE main IS NOT NULL AND main <> ''),
tree AS (SELECT id, slug, parent FROM store_categories),
{level(1, "tree", f"SELECT CAST(0 AS BIGINT) AS parent, {sql_store_slug('main')} AS slug FROM p")},
p1 AS (SELECT p.*, r1.id AS main_id FROM p LEFT JOIN r1 ON r1.parent = 0 AND r1.slug = {sql_store_slug('p.main')}),
{level(2, "t1", f"SELECT main_id AS parent, {sql_store_slug('sub')} AS slug FROM p1 WHERE sub <> ''")},
p2 AS (
    SELECT p1.*, r2.id AS sub_id FROM p1 LEFT JOIN r2
    ON p1.sub <> '' AND r2.parent = p1.main_id AND r2.slug = {sql_store_slug('p1.sub')}
),
{level(3, "t2", f"SELECT sub_id AS parent, {sql_store_slug('sub2')} AS slug FROM p2 WHERE sub <> '' AND sub2 <> ''")},
p3 AS (
    SELECT p2.*, r3.id AS sub2_id FROM p2 LEFT JOIN r3
    ON p2.sub <> '' AND p2.sub2 <> '' AND r3.parent = p2.sub_id AND r3.slug = {sql_store_slug('p2.sub2')}
)
SELECT a.main, a.sub, a.sub2, p3.main_id, p3.sub_id, p3.sub2_id
FROM paths a LEFT JOIN p3
ON a.main IS NOT DISTINCT FROM p3.main AND a.sub IS NOT DISTINCT FROM p3.sub AND a.sub2 IS NOT DISTINCT FROM p3.sub2
"""


# Reference SQL of the id chain of each taxonomy path, new ids numbered in (parent, slug) order per level.
ENSURE_CATEGORIES_SQL = _ensure_categories_sql()
