"""Property-graph export in the bulk-load CSV form.

Vertices carry ``~id`` (``<label>_<key>``), ``~label`` and one
``name:Type`` column per property; edges carry ``~id``
(``<from>__<label>__<to>``), ``~from``, ``~to`` and ``~label``.  Rows are
mapped with one ``select``; nothing is de-duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.sinks.files import CSV_EXPORT_OPTIONS

TYPE_NAMES = {"string": "String", "double": "Double", "int": "Int", "bigint": "Long", "boolean": "Bool", "date": "Date"}


def prefixed_id(prefix: str, key) -> Column:
    """'<prefix>_<key as decimal text>'; a NULL key gives NULL."""
    k = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit(f"{prefix}_"), k.cast("string"))


def graph_vertices(df: DataFrame, label: str, key: str, props: Sequence[tuple[str, str]]) -> DataFrame:
    """(id, label, prop...) per row; ``props`` are (source column, property name)."""
    return df.select(
        prefixed_id(label, key).alias("id"), F.lit(label).alias("label"), *[F.col(src).alias(name) for src, name in props]
    )


def graph_edges(df: DataFrame, label: str, src: tuple[str, str], dst: tuple[str, str]) -> DataFrame:
    """(id, from_id, to_id, label) per row with a non-NULL source key; ``src``/``dst`` are (vertex label, key column)."""
    rows = df.filter(F.col(src[1]).isNotNull() & F.col(dst[1]).isNotNull())
    from_id = prefixed_id(src[0], src[1])
    to_id = prefixed_id(dst[0], dst[1])
    return rows.select(
        F.concat(from_id, F.lit(f"__{label}__"), to_id).alias("id"), from_id.alias("from_id"), to_id.alias("to_id"), F.lit(label).alias("label")
    )


def checked_edges(df: DataFrame, label: str, src: tuple[str, str], dst: tuple[str, str], sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Each distinct edge of :func:`graph_edges` with its number of rows (``n``) and whether its ends exist.

    ``sources`` and ``targets`` have one column with the keys of the vertices at either end.
    Edges are counted and looked up by their bare keys, and get their much longer ids
    only then.  Spark splits a vertex that holds a large share of the edges.
    """
    keys = df.select(F.col(src[1]).alias("_from"), F.col(dst[1]).alias("_to")).dropna()
    distinct = keys.groupBy("_from", "_to").agg(F.count("*").alias("n"))
    for end, vertices in (("from", sources), ("to", targets)):
        known = vertices.toDF(f"_{end}").distinct().withColumn(f"has_{end}", F.lit(True))
        distinct = distinct.join(known, f"_{end}", "left").fillna(False, [f"has_{end}"])
    from_id, to_id = prefixed_id(src[0], "_from"), prefixed_id(dst[0], "_to")
    edge_id = F.concat(from_id, F.lit(f"__{label}__"), to_id)
    return distinct.select(F.lit(label).alias("label"), edge_id.alias("id"), from_id.alias("from_id"), to_id.alias("to_id"), "n", "has_from", "has_to")


def edge_audit(checked: DataFrame, labels: Sequence[str]) -> DataFrame:
    """One row per label, from :func:`checked_edges`: edges, ids, edges without one of their vertices, and ids that can be loaded."""
    counted = checked.groupBy("label").agg(
        F.sum("n").alias("n_edges"),
        F.count("*").alias("n_ids"),
        F.sum(F.when(~F.col("has_from"), F.col("n"))).alias("missing_from"),
        F.sum(F.when(~F.col("has_to"), F.col("n"))).alias("missing_to"),
        F.count_if(F.col("has_from") & F.col("has_to")).alias("n_loadable"),
    )
    named = checked.sparkSession.createDataFrame([(label,) for label in labels], "label string")
    return named.join(counted, "label", "left").fillna(0)


def vertex_headers(df: DataFrame) -> list[str]:
    """Bulk-load headers of a vertex frame: ~id, ~label, then name:Type."""
    types = dict(df.dtypes)
    return ["~id", "~label"] + [f"{c}:{TYPE_NAMES.get(types[c], 'String')}" for c in df.columns[2:]]


EDGE_HEADERS = ["~id", "~from", "~to", "~label"]


def write_graph_csv(df: DataFrame, headers: Sequence[str], path: str, files: int | None = None) -> int:
    """Write one CSV folder with the given header names; returns the number of rows written.

    Small partitions are merged and large ones split, so the folder holds few
    files of a handy size; ``files`` asks for at most so many instead.  Fields holding
    commas, quotes or newlines are quoted, quotes doubled, blanks kept.
    """
    out = df.toDF(*headers)
    out = out.coalesce(files) if files else out.hint("rebalance")
    out.write.mode("errorifexists").options(**CSV_EXPORT_OPTIONS).option("header", "true").csv(path)
    # Counting reads no property columns, and none of the files just written.
    return df.count()


def read_graph_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported folder back (multi-line fields included)."""
    return spark.read.options(**CSV_EXPORT_OPTIONS).option("header", "true").option("multiLine", "true").csv(path)


@dataclass(frozen=True)
class GraphSpec:
    """One export: a SQL query and how to map its rows (vertex or edge)."""

    name: str
    kind: str  # "vertex" or "edge"
    sql: str
    key: str = ""
    props: Sequence[tuple[str, str]] = field(default_factory=tuple)
    src: tuple[str, str] = ("", "")
    dst: tuple[str, str] = ("", "")
    files: int | None = None


def graph_export(spark: SparkSession, specs: Sequence[GraphSpec], root: str) -> DataFrame:
    """Run every spec into its own CSV folder, all vertex specs before any edge spec.

    Returns (spec_name, kind, seq, n_rows), where n_rows counts the rows of the spec.
    """
    ordered = [s for s in specs if s.kind == "vertex"] + [s for s in specs if s.kind == "edge"]
    report = []
    for seq, spec in enumerate(ordered, start=1):
        rows = spark.sql(spec.sql)
        if spec.kind == "vertex":
            mapped = graph_vertices(rows, spec.name, spec.key, spec.props)
            headers = vertex_headers(mapped)
        elif spec.kind == "edge":
            mapped = graph_edges(rows, spec.name, spec.src, spec.dst)
            headers = EDGE_HEADERS
        else:
            raise ValueError(f"unknown spec kind {spec.kind!r}")
        path = f"{root.rstrip('/')}/{seq:02d}-{spec.name}"
        report.append((spec.name, spec.kind, seq, write_graph_csv(mapped, headers, path, spec.files)))
    return spark.createDataFrame(report, "spec_name string, kind string, seq int, n_rows bigint")
