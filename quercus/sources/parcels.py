"""Parcel records and their outcome feed: the training data of the parcel-outcome model.

Parcel rows may be delivered more than once (copies are identical), so each ``parcel_id``
counts once. The outcome feed may hold corrections; the current outcome of a parcel is its
record with the greatest ``recorded_at``, ties to the greatest outcome (NULL lowest), then
the greatest source. Attribute values must match the declared domains exactly.

Every per-parcel step aggregates on ``parcel_id``, so the deduplicated parcels and the
current outcomes come out hash-partitioned on the same key and join without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quercus.functions.columns import weight_band
from quercus.sources.schema_text import Schema

#: The categorical attributes of a parcel, in the order of the stored tree's header.
ATTRIBUTES = ("carrier", "service", "origin_zone", "dest_zone", "weight_band", "packaging", "insured", "weekday")

PARCEL_KEYS = ["parcel_id", "sender_id", "shipped_at", "loaded_at"]


def distinct_parcels(parcels: DataFrame) -> DataFrame:
    """One row per ``parcel_id`` (repeated deliveries are identical copies), with ``weight_band``."""
    return parcels.dropDuplicates(["parcel_id"]).withColumn("weight_band", weight_band("weight_g"))


def bin_parcel_weight(parcels: DataFrame) -> DataFrame:
    return distinct_parcels(parcels).select("parcel_id", "weight_g", "weight_band")


def declared(col: Column, domain: tuple[str, ...] | list[str]) -> Column:
    """True when ``col`` is exactly one of the declared values (NULL counts as undeclared)."""
    return F.coalesce(col.isin(list(domain)), F.lit(False))


def first_failing_attribute(schema: Schema) -> Column:
    """Name of the first attribute (header order) whose value is NULL or undeclared."""
    expr = F.lit(None).cast("string")
    for feat, dom in reversed(list(zip(schema.features, schema.domains))):
        expr = F.when(~declared(F.col(feat), dom), F.lit(feat)).otherwise(expr)
    return expr


def checked_parcels(parcels: DataFrame, schema: Schema) -> DataFrame:
    """One row per ``parcel_id`` with ``failed_attr``, the first attribute that is not declared (else NULL), and its value."""
    p = distinct_parcels(parcels).withColumn("failed_attr", first_failing_attribute(schema))
    value = F.lit(None).cast("string")
    for feat in schema.features:
        value = F.when(F.col("failed_attr") == feat, F.col(feat)).otherwise(value)
    return p.select(*PARCEL_KEYS, "failed_attr", value.alias("failed_value"), *schema.features)


def ingest_parcels(parcels: DataFrame, schema: Schema) -> DataFrame:
    """Clean parcels: one per ``parcel_id``, every attribute declared, weight band derived."""
    return checked_parcels(parcels, schema).filter("failed_attr is null").drop("failed_attr", "failed_value")


def quarantined_parcels(parcels: DataFrame, schema: Schema) -> DataFrame:
    """Parcels left out of the clean table, with the first failing attribute and its value."""
    return checked_parcels(parcels, schema).filter("failed_attr is not null")


def repairable_parcels(quarantined: DataFrame, schema: Schema) -> DataFrame:
    """Of the quarantined parcels those whose values are declared once case and outer white space are ignored.

    ``weight_band`` is derived, so it is never repaired. The attributes hold the declared values
    and ``n_repaired`` counts those that changed.
    """
    def plain(c: Column) -> Column:
        return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))

    repaired = {}
    for feat, dom in zip(schema.features, schema.domains):
        value = F.lit(None).cast("string")
        for v in reversed(dom if feat != "weight_band" else ()):
            value = F.when(plain(F.col(feat)) == plain(F.lit(v)), F.lit(v)).otherwise(value)
        repaired[feat] = F.when(declared(F.col(feat), dom), F.col(feat)).otherwise(value)
    p = quarantined.select(*PARCEL_KEYS, *schema.features, *(v.alias(f"_{f}") for f, v in repaired.items()))
    changed = sum((F.coalesce(F.col(f) != F.col(f"_{f}"), F.lit(False)).cast("int") for f in schema.features), F.lit(0))
    return p.dropna(subset=[f"_{f}" for f in schema.features]).select(
        *PARCEL_KEYS, *(F.col(f"_{f}").alias(f) for f in schema.features), changed.alias("n_repaired"))


def _current_struct() -> Column:
    return F.max(F.struct("recorded_at", "outcome", "source"))


def current_outcomes(events: DataFrame) -> DataFrame:
    """One latest record per parcel: greatest ``recorded_at``, then outcome (NULL lowest), then source.

    ``max(struct(...))`` is associative, commutative and idempotent, so merging the feed in any
    batches and order, repeats included, gives the same table; it also combines map-side.
    """
    cur = events.groupBy("parcel_id").agg(_current_struct().alias("c"))
    return cur.select("parcel_id", "c.outcome", "c.recorded_at", "c.source")


def outcome_conflicts(events: DataFrame) -> DataFrame:
    """Parcels whose feed holds two or more distinct non-NULL outcomes, with how they resolve.

    One aggregation per parcel: ``same_instant`` compares the greatest and least outcome among
    the records at the greatest ``recorded_at``, taken with two struct extrema.
    """
    agg = events.groupBy("parcel_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.size(F.collect_set("outcome")).cast("long").alias("n_outcomes"),
        _current_struct().alias("hi"),
        F.min(F.struct((-F.unix_micros("recorded_at")).alias("t"), F.col("outcome").alias("outcome"))).alias("lo"),
    )
    return agg.filter(F.col("n_outcomes") >= 2).select(
        "parcel_id",
        "n_records",
        "n_outcomes",
        F.col("hi.outcome").alias("current"),
        (~F.col("hi.outcome").eqNullSafe(F.col("lo.outcome"))).alias("same_instant"),
    )


def training_view(parcels: DataFrame, events: DataFrame, schema: Schema, extra: list[str] | None = None) -> DataFrame:
    """Clean parcels joined to their current outcome, kept when it is a declared class.

    Columns: ``parcel_id``, the attributes in header order, ``label`` and any ``extra``
    parcel columns (such as ``shipped_at`` or ``loaded_at``).
    """
    extra = list(extra or [])
    clean = ingest_parcels(parcels, schema).select("parcel_id", *schema.features, *extra)
    cur = current_outcomes(events).select("parcel_id", F.col("outcome").alias("label"))
    return clean.join(cur, "parcel_id").filter(declared(F.col("label"), schema.classes)).select(
        "parcel_id", *schema.features, "label", *extra
    )


def duplicate_delivery_report(parcels: DataFrame) -> DataFrame:
    return (
        parcels.groupBy("parcel_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("loaded_at").alias("first_loaded_at"))
        .filter(F.col("copies") > 1)
    )


def check_parcel_domains(parcels: DataFrame, events: DataFrame, schema: Schema, with_outcome: bool = True) -> DataFrame:
    """Per attribute, each NULL or undeclared value with the number of parcels holding it.

    Counted over distinct parcels and, as attribute ``outcome``, over current outcomes.
    Only offending cells leave the map side, and the ``(attr, value)`` key space is tiny,
    so partial aggregation absorbs hot values.
    """
    p = distinct_parcels(parcels)
    bad = [
        F.when(~declared(F.col(f), d), F.struct(F.lit(f).alias("attr"), F.col(f).alias("value")))
        for f, d in zip(schema.features, schema.domains)
    ]
    cells = p.select(F.explode(F.array(*bad)).alias("c")).filter(F.col("c").isNotNull()).select("c.attr", "c.value")
    if with_outcome:
        cur = current_outcomes(events).filter(~declared(F.col("outcome"), schema.classes))
        cells = cells.unionByName(cur.select(F.lit("outcome").alias("attr"), F.col("outcome").alias("value")))
    return cells.groupBy("attr", "value").agg(F.count(F.lit(1)).alias("n"))


def encode_ordinals(df: DataFrame, schema: Schema, keep: list[str]) -> DataFrame:
    """Replace each attribute value by its 0-based position in its declared domain (NULL if absent)."""
    out = [F.col(c) for c in keep]
    for feat, dom in zip(schema.features, schema.domains):
        pos = F.array_position(F.array(*[F.lit(v) for v in dom]), F.col(feat))
        out.append(F.when(pos > 0, pos - 1).cast("int").alias(feat))
    return df.select(*out)


def approx_domain_sizes(parcels: DataFrame, features: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL raw values per attribute and for ``sender_id``.

    One pass, one row of sketches per partition merged map-side; at ``rsd = 0.01`` the
    estimate stays well within 5% of the true count.
    """
    p = parcels.withColumn("weight_band", weight_band("weight_g"))
    cols = list(features) + ["sender_id"]
    agg = p.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(c) for c in cols])
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("attr"), F.col(c).cast("long").alias("n_distinct")) for c in cols])).alias("r")
    ).select("r.attr", "r.n_distinct")
