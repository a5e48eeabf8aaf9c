"""Header ("names") files: declared attributes, their value domains, and the class.

Line grammar, first match wins:

- an empty line is skipped;
- ``Class values: a, b`` declares the class domain;
- lines starting with ``Attributes values: `` or ``Name File: `` are skipped;
- any other line is ``name: v1, v2, ...`` and declares the next attribute.

The name is the text before the first colon, unchanged. The values are the text between the
first and second colon (anything after a second colon is dropped), split on commas, with every
space removed from each value. The class line must come after all attributes.

Headers arrive as a table of lines (``dataset_id, file_name, line_no, line``), so every
dataset is parsed by the same DataFrame plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CLASS_PREFIX = "Class values: "
SKIP_PREFIXES = ("Attributes values: ", "Name File: ")

def parse_headers(schema_lines: DataFrame) -> DataFrame:
    """One row per dataset: its declarations in file order, and what makes its header unusable.

    ``declared`` holds ``name`` (NULL for a class line) and ``values`` of every attribute and class line.
    ``issues`` is empty for a clean header. The lines of a header are gathered in one
    aggregation and taken apart as an array, so a single exchange serves every use.
    """
    lines = schema_lines.groupBy("dataset_id").agg(
        F.array_sort(F.collect_set(F.struct("file_name", "line_no", "line"))).alias("lines"))
    text = F.filter(F.transform("lines", lambda x: x["line"]), lambda x: (x != "") & ~x.startswith(SKIP_PREFIXES[0]) & ~x.startswith(SKIP_PREFIXES[1]))

    def declaration(line: Column) -> Column:
        is_class = line.startswith(CLASS_PREFIX)
        listed = F.when(is_class, F.substring(line, len(CLASS_PREFIX) + 1, 1 << 30)).otherwise(F.split_part(line, F.lit(":"), F.lit(2)))
        return F.struct(F.when(~is_class, F.substring_index(line, ":", 1)).alias("name"),
                        F.transform(F.split(listed, ",", -1), lambda v: F.replace(v, F.lit(" "), F.lit(""))).alias("values"))

    headers = lines.select("dataset_id", F.transform(text, declaration).alias("declared"))
    classes = F.filter("declared", lambda d: d["name"].isNull())
    names = F.filter(F.transform("declared", lambda d: d["name"]), lambda n: n.isNotNull())
    is_class = F.transform("declared", lambda d: d["name"].isNull())
    issues = {
        "no_class": F.size(classes) == 0,
        "class_not_last": (F.size(classes) > 0) & (F.array_position(is_class, F.lit(True)) <= F.size(names)),
        "many_class": F.size(classes) > 1,
        "no_attributes": F.size(names) == 0,
        "duplicate_name": F.size(names) > F.size(F.array_distinct(names)),
        "duplicate_value": F.exists("declared", lambda d: F.size(d["values"]) > F.size(F.array_distinct(d["values"]))),
        "empty_value": F.exists("declared", lambda d: F.array_contains(d["values"], "")),
    }
    found = F.array_compact(F.array(*(F.when(wrong, F.lit(name)) for name, wrong in issues.items())))
    return headers.select(F.col("dataset_id").cast("long"), "declared", found.alias("issues"))


def check_schema_text(schema_lines: DataFrame) -> DataFrame:
    """One row per dataset and problem that makes its header unusable (clean headers give none)."""
    return parse_headers(schema_lines).select("dataset_id", F.explode("issues").alias("issue"))


def parse_schema_text(schema_lines: DataFrame) -> DataFrame:
    """The ``domains`` table of every clean header.

    Columns ``dataset_id, attr_idx, attr, ordinal, value, is_label``: attributes get
    ``attr_idx`` 0, 1, ... in line order; the class row has ``attr_idx = k``, ``attr`` NULL and
    ``is_label`` true. Datasets with any header issue give no rows.
    """
    clean = parse_headers(schema_lines).where(F.size("issues") == 0)
    return (clean.select("dataset_id", F.posexplode("declared").alias("attr_idx", "d"))
            .select("dataset_id", "attr_idx", F.col("d.name").alias("attr"), F.posexplode("d.values").alias("ordinal", "value"))
            .withColumn("is_label", F.col("attr").isNull()))


@dataclass(frozen=True)
class Schema:
    """The declared schema of one dataset: feature names and domains in order, and the classes."""

    features: tuple[str, ...]
    domains: tuple[tuple[str, ...], ...]
    classes: tuple[str, ...]

    @property
    def branching(self) -> int:
        """Largest declared domain, class domain included: the base of the node numbering."""
        return max([len(d) for d in self.domains] + [len(self.classes)])

    def domain(self, feature: str) -> tuple[str, ...]:
        return self.domains[self.features.index(feature)]

    def as_dict(self) -> dict[str, list[str]]:
        return {f: list(d) for f, d in zip(self.features, self.domains)}


def header_schemas(headers: DataFrame | dict[int, Schema]) -> dict[int, Schema]:
    """Parsed schemas of a header table; schemas that are parsed already pass through.

    A job parses its headers once and hands the result on, so that a rewritten header counts
    from the next job on.
    """
    if isinstance(headers, dict):
        return headers
    return {r["dataset_id"]: _schema_of(r["declared"]) for r in sorted(parse_headers(headers).collect()) if not r["issues"]}


def domains_frame(spark: SparkSession, schemas: dict[int, Schema]) -> DataFrame:
    """The ``domains`` table rebuilt from parsed schemas as a local relation (no scan)."""
    rows = []
    for ds, sc in schemas.items():
        for i, (f, d) in enumerate(zip(sc.features, sc.domains)):
            rows += [(ds, i, f, o, v, False) for o, v in enumerate(d)]
        rows += [(ds, len(sc.features), None, o, v, True) for o, v in enumerate(sc.classes)]
    return spark.createDataFrame(
        rows, "dataset_id bigint, attr_idx int, attr string, ordinal int, value string, is_label boolean"
    )


def _schema_of(declared: list) -> Schema:
    """The schema of a clean header from its declarations, the class last."""
    *features, classes = declared
    return Schema(tuple(f["name"] for f in features), tuple(tuple(f["values"]) for f in features), tuple(classes["values"]))
