"""Column expressions for cleaning feed and catalog text.

Every function takes and returns a ``Column`` built from Spark's own
functions, so it runs inside whole-stage code generation on the executors.
White space follows the JavaScript notion used by feed producers: ASCII white
space, every Unicode separator (no-break space included) and the byte order
mark U+FEFF. Java's ``\\s`` alone misses the last two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character: ASCII white space, Unicode separators, BOM.
WS = r"[\s\p{Z}\x{FEFF}]"
WS_RUN = WS + "+"
# The same characters one by one.
WS_CHARS = "\t\n\x0b\f\r \u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000\ufeff"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim white space at both ends, BOM and no-break space included."""
    return F.btrim(col(c), F.lit(WS_CHARS))


def squeeze_ws(c: Column | str, to: str = " ") -> Column:
    return F.regexp_replace(col(c), WS_RUN, to)


def is_blank(c: Column | str) -> Column:
    """True for null or a string that is empty after trimming."""
    c = col(c)
    return c.isNull() | (trim_ws(c) == "")


def nonempty(c: Column | str) -> Column:
    """Null for null or '' (no trimming), else the value."""
    return F.nullif(col(c), F.lit(""))


# ---------------------------------------------------------------- header keys


def ingest_key(c: Column | str) -> Column:
    """Header key used when reading a feed: trim, lower, white-space runs to '_'."""
    return squeeze_ws(F.lower(trim_ws(c)), "_")


def update_key(c: Column | str) -> Column:
    """Header key of the update flow: the ingest key without characters outside [a-z0-9_]."""
    return F.regexp_replace(ingest_key(c), r"[^a-z0-9_]", "")


def update_key_from_ingest(c: Column | str) -> Column:
    """:func:`update_key` of an ingest key. Most keys hold no other characters, which a search tells faster than a replacement."""
    return F.when(col(c).rlike(r"^[a-z0-9_]*+\z"), col(c)).otherwise(F.regexp_replace(col(c), r"[^a-z0-9_]", ""))


def create_key(c: Column | str) -> Column:
    """Header key of the create flow: drop '*', ingest, drop '(' ')', '-' to '_', squeeze '_'."""
    k = ingest_key(F.regexp_replace(col(c), r"\*", ""))
    k = F.regexp_replace(k, r"[()]", "")
    k = F.regexp_replace(k, "-", "_")
    return F.regexp_replace(k, "_{2,}", "_")


def create_key_from_ingest(c: Column | str) -> Column:
    """:func:`create_key` of an ingest key. Most keys hold nothing that it changes."""
    return F.when(col(c).rlike(r"^_?+(?:[!-'+,./0-9:-@\[-^`a-z{-~]++_?+)*+\z"), col(c)).otherwise(create_key(c))


# -------------------------------------------------------------- manufacturers


def manufacturer_key(c: Column | str) -> Column:
    """Comparison key of a manufacturer spelling.

    Lower-case, every white-space run to one space, delete '.' and ',', trim,
    in that order, so spellings differing only in case, spacing, dots or
    commas share a key.
    """
    k = squeeze_ws(F.lower(col(c)), " ")
    # Spaces are the only white space left.
    return F.trim(F.translate(k, ".,", ""))


# -------------------------------------------------------------- catalog text


def normalize_text(c: Column | str) -> Column:
    """Text as compared between feed and catalog.

    Null gives ''. Tags ``<...>`` are removed and the result trimmed; when
    nothing is left the trimmed input is used. A few entities are decoded,
    white-space runs squeezed to one space and the result trimmed. Case stays.
    """
    raw = F.coalesce(col(c), F.lit(""))
    return F.when(raw.rlike(PLAIN_TEXT), raw).otherwise(_normalize_marked_text(raw))


# Words of ASCII characters with single spaces between them, without markup or entities: normalising changes nothing.
PLAIN_TEXT = r"^[!-%'-;=-~]++(?: [!-%'-;=-~]++)*+\z"


def _normalize_marked_text(raw: Column) -> Column:
    stripped = trim_ws(F.regexp_replace(raw, r"<[^>]*>", ""))
    t = F.when(raw.contains("<") & (stripped != ""), stripped).otherwise(trim_ws(raw))
    # Replacements in this order: mis-encoded registered sign, degree,
    # no-break space, ampersand, less-than, greater-than.
    for old, new in (
        ("¬Æ", "®"),
        ("&deg;", "°"),
        ("&nbsp;", " "),
        ("&amp;", "&"),
        ("&lt;", "<"),
        ("&gt;", ">"),
    ):
        t = F.replace(t, F.lit(old), F.lit(new))
    # Spaces are the only white space left.
    return F.trim(squeeze_ws(t, " "))


# ---------------------------------------------------------------- categories


def category_name_taxonomy(c: Column | str) -> Column:
    """Taxonomy dialect: no-break space to space, trim, lower, squeeze white space."""
    t = F.regexp_replace(col(c), "\u00a0", " ")
    return squeeze_ws(F.lower(trim_ws(t)), " ")


def category_name_store(c: Column | str) -> Column:
    """Store dialect: taxonomy dialect, then runs of non letters/digits to one space, trim."""
    t = F.regexp_replace(category_name_taxonomy(c), r"[^\p{L}\p{N}]+", " ")
    return trim_ws(t)


def file_slug(c: Column | str) -> Column:
    """Slug used to name folders: lower, non [a-z0-9] runs to '-', strip '-'; '' gives 'unknown'."""
    s = F.regexp_replace(F.lower(col(c)), r"[^a-z0-9]+", "-")
    s = F.regexp_replace(s, r"^-+|-+$", "")
    return F.when(s.isNull() | (s == ""), F.lit("unknown")).otherwise(s)


def store_slug(c: Column | str) -> Column:
    """Slug the shop derives from a category name: trim, lower, '/' to space,
    keep only [a-z0-9], white space and '-', white-space runs to '-'."""
    s = F.lower(trim_ws(col(c)))
    s = F.regexp_replace(s, "/", " ")
    s = F.regexp_replace(s, r"[^a-z0-9\s\p{Z}\x{FEFF}-]", "")
    return F.regexp_replace(s, WS_RUN, "-")


def split_path(c: Column | str) -> Column:
    """Pieces of a 'A > B > C' path: split on '>', trim, drop empty pieces."""
    parts = F.transform(F.split(F.coalesce(col(c), F.lit("")), ">"), lambda p: trim_ws(p))
    return F.filter(parts, lambda p: p != "")


def join_path(main: Column, sub: Column, sub2: Column) -> Column:
    """Non-empty levels joined by ' > '; null when none."""
    s = F.concat_ws(" > ", nonempty(main), nonempty(sub), nonempty(sub2))
    return F.when(s != "", s)


# ------------------------------------------------------------------ labels


def _capitalize_words(c: Column) -> Column:
    return F.when(c.rlike(r"^[a-z0-9 ]*\z"), F.initcap(c)).otherwise(_capitalize_any_words(c))


def _capitalize_any_words(c: Column) -> Column:
    # Upper-case the first character of every run of word characters, the
    # positions a regular-expression word boundary marks before a word char.
    tokens = F.regexp_extract_all(c, F.lit(r"([A-Za-z0-9_]+|[^A-Za-z0-9_]+)"), 1)
    return F.array_join(
        F.transform(
            tokens,
            lambda t: F.when(
                t.rlike("^[A-Za-z0-9_]"), F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30))
            ).otherwise(t),
        ),
        "",
    )


def field_label_update(c: Column | str) -> Column:
    """Display label of the update flow: '_' and '-' to space, capitalise words."""
    return _capitalize_words(F.translate(col(c), "_-", "  "))


def field_label_create(c: Column | str) -> Column:
    """Display label of the create flow: '_' to space, capitalise words."""
    return _capitalize_words(F.translate(col(c), "_", " "))


# ------------------------------------------------------------------ misc


def clean_file_key(c: Column | str) -> Column:
    """Folder-safe name of a feed file key: drop one trailing '.csv' (any case), '/' to '_'."""
    return F.translate(F.regexp_replace(col(c), r"(?i)\.csv$", ""), "/", "_")


def kv_first(kv: Column | str, key: str, any_case: bool = False) -> Column:
    """First entry of a key/value array with the given key (null if none)."""
    if any_case:
        return F.get(F.filter(col(kv), lambda e: F.lower(e["key"]) == key.lower()), 0)
    return F.get(F.filter(col(kv), lambda e: e["key"] == key), 0)


def meta_value(kv: Column | str, key: str, default: str | None = None, any_case: bool = False) -> Column:
    """Value of the first entry with ``key``; ``default`` when absent, null or ''."""
    v = kv_first(kv, key, any_case)["value"]
    if default is None:
        return v
    return F.coalesce(nonempty(v), F.lit(default))


def kv_last_value(kv: Column | str, keys: list[str]) -> Column:
    """Value of the last entry whose key is one of ``keys`` (column order)."""
    return F.get(F.reverse(F.filter(col(kv), lambda e: e["key"].isin(keys))), 0)["value"]


# Reference SQL (DuckDB, tables as views by name) used by the tests.
CLEAN_FILE_KEY_SQL = r"""
SELECT DISTINCT file_key, replace(regexp_replace(file_key, '(?i)\.csv$', ''), '/', '_') AS clean_file_key
FROM feed_records
"""

QUANTITY_META_VALUE_SQL = """
SELECT id, coalesce(nullif(list_filter(meta_data, lambda e: e.key = 'quantity')[1].value, ''), '0') AS value
FROM catalog_products
"""

# manufacturer_key in DuckDB's dialect: lower, white-space runs to one
# space, drop '.' and ',', trim white space.
MANUFACTURER_KEY_SQL_EXPR = r"""
regexp_replace(
    regexp_replace(regexp_replace(lower({c}), '[\t\n\v\f\r \p{{Z}}\x{{FEFF}}]+', ' ', 'g'), '[.,]', '', 'g'),
    '^[\t\n\v\f\r \p{{Z}}\x{{FEFF}}]+|[\t\n\v\f\r \p{{Z}}\x{{FEFF}}]+$', '', 'g')
"""

# The same cleaning steps as SQL expressions in DuckDB's dialect, used to
# state reference SQL for the tests.
SQL_WS = r"[\t\n\v\f\r \p{Z}\x{FEFF}]"


def sql_trim_ws(c: str) -> str:
    return f"regexp_replace({c}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


def sql_ingest_key(c: str) -> str:
    return f"regexp_replace(lower({sql_trim_ws(c)}), '{SQL_WS}+', '_', 'g')"


def sql_manufacturer_key(c: str) -> str:
    return sql_trim_ws(f"regexp_replace(regexp_replace(lower({c}), '{SQL_WS}+', ' ', 'g'), '[.,]', '', 'g')")


def sql_category_name_taxonomy(c: str) -> str:
    return f"regexp_replace(lower({sql_trim_ws(f'replace({c}, chr(160), chr(32))')}), '{SQL_WS}+', ' ', 'g')"


def sql_category_name_store(c: str) -> str:
    return sql_trim_ws(f"regexp_replace({sql_category_name_taxonomy(c)}, '[^\\p{{L}}\\p{{N}}]+', ' ', 'g')")


def sql_update_key(c: str) -> str:
    return f"regexp_replace({sql_ingest_key(c)}, '[^a-z0-9_]', '', 'g')"


def sql_create_key(c: str) -> str:
    k = sql_ingest_key(f"replace({c}, '*', '')")
    k = f"replace(regexp_replace({k}, '[()]', '', 'g'), '-', '_')"
    return f"regexp_replace({k}, '_{{2,}}', '_', 'g')"


def _normalize_text_sql() -> str:
    raw = "coalesce(raw, '')"
    stripped = sql_trim_ws(f"regexp_replace({raw}, '<[^>]*>', '', 'g')")
    t = f"CASE WHEN {stripped} <> '' THEN {stripped} ELSE {sql_trim_ws(raw)} END"
    for old, new in (("¬Æ", "®"), ("&deg;", "°"), ("&nbsp;", " "), ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">")):
        t = f"replace({t}, '{old}', '{new}')"
    return f"""
WITH raws AS (
    SELECT name AS raw FROM catalog_products UNION SELECT description FROM catalog_products
    UNION SELECT short_description FROM catalog_products
)
SELECT raw, {sql_trim_ws(f"regexp_replace({t}, '{SQL_WS}+', ' ', 'g')")} AS normalized FROM raws
"""


NORMALIZE_TEXT_SQL = _normalize_text_sql()


def sql_store_slug(c: str) -> str:
    s = f"replace(lower({sql_trim_ws(c)}), '/', ' ')"
    s = f"regexp_replace({s}, '[^a-z0-9\\t\\n\\v\\f\\r \\p{{Z}}\\x{{FEFF}}-]', '', 'g')"
    return f"regexp_replace({s}, '{SQL_WS}+', '-', 'g')"
