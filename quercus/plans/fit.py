"""Fitting entry points: from any DataFrame of categorical columns to a stored node table.

``fit_tree`` takes a DataFrame, the feature columns in order, the label column and,
optionally, the declared domains. Without declared domains they are derived as the sorted
distinct values of the *whole* table, so every node still gets a child per value seen anywhere. Columns
may have millions of values: these stay in a stored table, with which the rows are joined.
A NULL or undeclared cell makes the fit fail with a sample of the offending rows.

``by`` grows one tree per value of a column in the same passes, and ``used`` removes attributes
from the start (they still count for numbering and attribute order). ``during`` grows one tree per day from
rows that each hold for a span of days.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quercus.functions.numbering import dense_number
from quercus.plans.daily import grow_daily_trees
from quercus.plans.learner import LevelStore, grow_trees, id_type_for
from quercus.sources.schema_text import Schema
from quercus.sources.storage import committed_path, write_committed

#: Derived values, over all columns, up to which they are fetched and written into the plan.
PLAN_VALUES = 10_000


class InvalidTrainingData(ValueError):
    """Raised when training rows hold NULL or undeclared values."""


def collapse_rows(df: DataFrame, features: Sequence[str], label: str, by: str | None = None,
                  weight: str | None = None) -> DataFrame:
    """One row per distinct attribute combination and label, with ``weight`` the number of rows.

    A hash aggregate with map-side combining; its output bounds the cost of every later level.
    """
    g = F.col(by) if by else F.lit(0)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    base = df.select(g.alias("_g"), *[F.col(f).cast("string").alias(f) for f in features],
                     F.col(label).cast("string").alias("label"), w.alias("_w"))
    return base.groupBy("_g", *features, "label").agg(F.sum("_w").alias("weight"))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct non-NULL values of the columns: ``attr_idx`` (place in ``columns``) and ``value``."""
    cells = F.array(*[F.struct(F.lit(i).alias("attr_idx"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)])
    return df.select(F.inline(cells)).filter(F.col("value").isNotNull()).distinct()


def _domains(values: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Values of each column in binary order, as lists on the driver."""
    out: dict[str, list[str]] = {c: [] for c in columns}
    for i, value in values.collect():
        out[columns[i]].append(value)
    return {c: sorted(v, key=_binary_key) for c, v in out.items()}


def _binary_key(value: str) -> bytes:
    """Sort key giving the binary UTF-8 order in which Spark compares strings."""
    return value.encode("utf-8")


def _ordinal(col: str, domain: Sequence[str]):
    pos = F.array_position(F.array(*[F.lit(v) for v in domain]), F.col(col))
    return F.when(pos > 0, (pos - 1).cast("int"))


def _check(rows: DataFrame, features: Sequence[str], classes: Sequence[str] | None) -> None:
    """Fail if a row has no ordinal for a value, or a label that is NULL or not among the ``classes``."""
    known = F.col("label").isNotNull() if classes is None else F.coalesce(F.col("label").isin(list(classes)), F.lit(False))
    shown = F.to_json(F.struct(*features, "label"), {"ignoreNullFields": "false"})
    n, example = rows.filter(F.exists("vals", F.isnull) | ~known).agg(F.sum("weight"), F.min(shown)).first()
    if n:
        raise InvalidTrainingData(f"{n} training rows hold NULL or undeclared values, for example: {example}")


def encode_by_schema(collapsed: DataFrame, schema: Schema) -> tuple[DataFrame, DataFrame]:
    """Rows with ``vals``, the ordinals of their values, and the domains, where both fit into the plan."""
    rows = collapsed.withColumn("vals", F.array(*[_ordinal(f, d) for f, d in zip(schema.features, schema.domains)]))
    domains = collapsed.sparkSession.createDataFrame(
        [(i, f, list(d)) for i, (f, d) in enumerate(zip(schema.features, schema.domains))],
        "attr_idx int, attr string, values array<string>")
    return rows, F.broadcast(domains)


def encode_by_table(collapsed: DataFrame, features: Sequence[str], ordinals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same by joins with ``ordinals`` (``attr_idx``, ``value``, ``ordinal``), for columns of any number of values.

    Each column is one join, which Spark broadcasts where the table is small.
    """
    rows = collapsed
    for i, f in enumerate(features):
        own = ordinals.filter(F.col("attr_idx") == i).select(F.col("value").alias(f), F.col("ordinal").alias(f"_ordinal_{i}"))
        rows = rows.join(own, f, "left")
    rows = rows.withColumn("vals", F.array(*[f"_ordinal_{i}" for i in range(len(features))]))
    listed = F.array_sort(F.collect_list(F.struct("ordinal", "value")))
    domains = ordinals.filter(F.col("attr_idx") < len(features)).groupBy("attr_idx").agg(F.transform(listed, lambda v: v["value"]).alias("values"))
    return rows, domains.withColumn("attr", F.element_at(F.array(*map(F.lit, features)), F.col("attr_idx") + 1))


def fit_tree(df: DataFrame, features: Sequence[str], label: str,
             domains: dict[str, Sequence[str]] | None = None, classes: Sequence[str] | None = None, *,
             by: str | None = None, during: str | None = None, used: Sequence[str] = (), max_depth: int | None = None,
             branching: int | None = None, store: LevelStore | None = None, weight: str | None = None,
             level_budget: int | None = None) -> DataFrame | None:
    """Learn a multiway tree (or one per value of ``by``) and return its node table.

    Columns: ``[by,] node_id, parent_id, depth, edge_attr, edge_value, split_attr, is_leaf,
    label, n, path, ordinal``. ``branching`` overrides the numbering base ``B``.
    ``store`` keeps the committed levels; pass the same store again to resume a stopped fit.
    ``level_budget`` caps the levels grown in this call (None is returned while unfinished).

    ``during`` names a column ``struct<start date, end date>``, the first and last day for which a row holds. The result
    has it too, in place of ``path`` and ``ordinal``: its records that hold on a day are the tree of that day's rows.
    Such a fit is made in one go, so it takes neither ``by`` nor ``level_budget``.
    """
    if not features:
        raise ValueError("a tree needs at least one feature")
    if during and (by or level_budget is not None):
        raise ValueError("daily trees are fitted without by and level_budget")
    spark = df.sparkSession
    store = store or LevelStore.fresh(spark)
    resuming = bool(store.levels("nodes"))
    features = list(features)
    collapsed = _kept(store, "input", lambda: collapse_rows(df, features, label, by or during, weight))
    wanted = [*(features if domains is None else []), *(["label"] if classes is None else [])]
    values = _kept(store, "values", lambda: distinct_values(collapsed, wanted)) if wanted else None
    if domains is None and values.count() > PLAN_VALUES:
        ordinals = _kept(store, "ordinals", lambda: dense_number(values, ["value"], "place", restart_by=["attr_idx"]).select(
            "attr_idx", "value", (F.col("place") - 1).alias("ordinal")))
        rows, fdom = encode_by_table(collapsed, features, ordinals)
        largest = max(ordinals.agg(F.max("ordinal")).first()[0] + 1, len(classes or ()))
    else:
        derived = _domains(values, wanted) if wanted else {}
        classes = derived["label"] if classes is None else classes
        schema = Schema(tuple(features), tuple(tuple((domains or derived)[f]) for f in features), tuple(classes))
        rows, fdom = encode_by_schema(collapsed, schema)
        largest = schema.branching
    if not resuming:
        _check(rows, features, classes)
    unused = [i for i, f in enumerate(features) if f not in set(used)]
    B = branching or largest
    id_type = id_type_for(B, len(unused) if max_depth is None else min(len(unused), max_depth))
    available = F.array(*[F.lit(i) for i in unused]).cast(T.ArrayType(T.IntegerType()))
    rows = rows.select("_g", "vals", "label", "weight", available.alias("unused"))
    if during:
        if id_type is None:
            raise ValueError("node ids of daily trees must fit into 38 digits")
        return grow_daily_trees(store, rows, fdom, classes, branching=B, n_unused=len(unused), id_type=id_type,
                                max_depth=max_depth).withColumnRenamed("_g", during)
    if by:
        groups = collapsed.select("_g").distinct()
    else:
        groups = F.broadcast(spark.range(1).select(F.lit(0).alias("_g")))
    groups = groups.select("_g", F.lit(B).cast("long").alias("branching"), available.alias("unused"))
    nodes = grow_trees(store, rows, fdom, groups, id_type=id_type, max_depth=max_depth, level_budget=level_budget)
    if nodes is None:
        return None
    return nodes.withColumnRenamed("_g", by) if by else nodes.drop("_g")


def _kept(store: LevelStore, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """A table of the store, made first if it is not there yet."""
    path = committed_path(store.spark, store.root, name) or write_committed(make(), store.root, name)
    return store.spark.read.parquet(path)


def fit_text_datasets(spark: SparkSession, valid: DataFrame, schemas: dict[int, Schema], *,
                      store: LevelStore | None = None, max_depth: int | None = None) -> DataFrame:
    """One tree per dataset of validated text lines, each with its own header's domains.

    ``valid``: ``dataset_id, ords array<int>`` (ordinals of the first ``k`` fields), ``label``
    and ``weight``, the number of such lines, read from a stored table. ``schemas``: the parsed headers of the
    datasets to fit. All datasets grow in the same passes; their domains travel as small local tables.
    """
    store = store or LevelStore.fresh(spark, "text-fit")
    bound_b = max((sc.branching for sc in schemas.values()), default=1)
    bound_k = max((len(sc.features) for sc in schemas.values()), default=0)
    id_type = id_type_for(bound_b, bound_k if max_depth is None else min(bound_k, max_depth))
    groups = spark.createDataFrame(
        [(ds, sc.branching, list(range(len(sc.features)))) for ds, sc in schemas.items()],
        "_g bigint, branching bigint, unused array<int>",
    )
    fdom = spark.createDataFrame(
        [(ds, i, f, list(d)) for ds, sc in schemas.items() for i, (f, d) in enumerate(zip(sc.features, sc.domains))],
        "_g bigint, attr_idx int, attr string, values array<string>",
    )
    rows = (valid.withColumn("_g", F.col("dataset_id").cast("long")).join(F.broadcast(groups.select("_g", "unused")), "_g")
            .groupBy("_g", F.col("ords").alias("vals"), "label", "unused").agg(F.sum("weight").alias("weight")))
    nodes = grow_trees(store, rows, F.broadcast(fdom), F.broadcast(groups), id_type=id_type, max_depth=max_depth)
    return nodes.withColumnRenamed("_g", "dataset_id")
