"""Best-label fuzzy matching by normalised edit distance.

``score = 1 - levenshtein(probe, label) / max(len(probe), len(label))``, in
characters. Only labels that can still reach the floor are compared: a score
of at least ``floor`` needs ``floor * len(probe) <= len(label) <=
len(probe) / floor``, so each probe is expanded into the label lengths it
allows and joined to the label dictionary on length, an equi-join against a
broadcast dictionary. Distance is computed with Spark's bounded
``levenshtein(a, b, threshold)``, which stops early once the floor is out of
reach. The winner per group is picked by a partial/final aggregate on a
sortable struct, so no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPS = 1e-9


def best_label(
    probes: DataFrame,
    labels: DataFrame,
    floor: float,
    group_cols: list[str],
    probe_rank: str | None = None,
    label_order: list[str] | None = None,
    payload: list[str] | None = None,
    labels_broadcast: bool = True,
) -> DataFrame:
    """Best label per group of probes, kept when its score reaches ``floor``.

    ``probes`` has ``group_cols``, a string column ``probe`` and optionally an
    integer ``probe_rank`` (higher wins ties). ``labels`` has a string column
    ``label``, tie-break columns ``label_order`` (lower wins) and ``payload``
    columns carried to the result. Returns ``group_cols``, ``score``,
    ``probe`` and the label, order and payload columns of the winner.
    """
    label_order = label_order or []
    payload = payload or []
    p = probes.where(F.col("probe").isNotNull() & (F.length("probe") > 0))
    plen = F.length("probe")
    lo = F.greatest(F.lit(1), F.ceil(plen * F.lit(floor) - F.lit(_EPS)).cast("int"))
    hi = F.floor(plen / F.lit(floor) + F.lit(_EPS)).cast("int")
    p = p.withColumn("_len", F.explode(F.sequence(lo, hi)))
    lab = labels.where(F.col("label").isNotNull() & (F.length("label") > 0)).withColumn(
        "_len", F.length("label")
    )
    if labels_broadcast:
        lab = F.broadcast(lab)
    pairs = p.join(lab, "_len")
    m = F.greatest(F.length("probe"), F.length("label"))
    thresh = F.floor((F.lit(1.0) - F.lit(floor)) * m + F.lit(_EPS)).cast("int")
    d = F.call_function("levenshtein", F.col("probe"), F.col("label"), thresh)
    pairs = pairs.withColumn("_d", d).where(F.col("_d") >= 0)
    pairs = pairs.withColumn("score", F.lit(1.0) - F.col("_d") / m).where(F.col("score") >= F.lit(floor) - F.lit(1e-12))
    rank = F.col(probe_rank) if probe_rank else F.lit(0)
    key = F.struct(
        (-F.col("score")).alias("neg_score"),
        (-rank).alias("neg_rank"),
        *[F.col(c).alias(c) for c in label_order],
        F.col("label").alias("label"),
        F.col("probe").alias("probe"),
        *[F.col(c).alias(c) for c in payload if c not in label_order],
    )
    best = pairs.groupBy(*group_cols).agg(F.min(key).alias("_b"))
    out = [F.col(c) for c in group_cols] + [(-F.col("_b.neg_score")).alias("score"), F.col("_b.probe").alias("probe"), F.col("_b.label").alias("label")]
    out += [F.col(f"_b.{c}").alias(c) for c in label_order]
    out += [F.col(f"_b.{c}").alias(c) for c in payload if c not in label_order]
    return best.select(*out)
