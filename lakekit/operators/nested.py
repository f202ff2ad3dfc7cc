"""Nested records: schema inference, type resolution, flattening and
relationalizing into a root table plus one child table per array.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def mixed_top_level_fields(variant_schema: str) -> list[str]:
    """Top-level fields a merged variant schema marks as seen with several types (VARIANT)."""
    if not variant_schema.startswith("OBJECT<"):
        return []
    body = variant_schema[len("OBJECT<") : -1]
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(body + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            fields.append(body[start:i].strip())
            start = i + 1
    out = []
    for f in fields:
        name, _, dtype = f.rpartition(": ")
        if dtype.strip() == "VARIANT":
            out.append(name.strip().strip("`"))
    return out


def resolve_choice_ddl(variant_schema: str) -> str:
    """Spark DDL from a variant schema: objects become structs, mixed types strings.

    Decimal numbers are read as doubles; every other single-typed field keeps
    its type.  Only types are replaced: they end the text or stand before ``<``, ``>`` or a comma.
    """
    types = {"OBJECT": "STRUCT", "VARIANT": "STRING"}
    resolve = lambda part: re.sub(r"\b(?:(OBJECT)(?=<)|(VARIANT)(?=[,>]|$)|DECIMAL\(\d+,\s*\d+\))", lambda m: types.get(m[0], "DOUBLE"), part)
    # Quoted names stay as they are.
    return "".join(part if i % 2 else resolve(part) for i, part in enumerate(re.split(r"(`(?:[^`]|``)*`)", variant_schema)))


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields become top-level columns named ``a<sep>b``; one ``select``.

    Raises when two paths would produce the same column name.
    """
    cols = []
    names = set()

    def walk(dtype: T.StructType, parts: list[str]):
        for f in dtype.fields:
            p = parts + [f.name]
            if isinstance(f.dataType, T.StructType):
                walk(f.dataType, p)
            else:
                name = sep.join(p)
                if name in names:
                    raise ValueError(f"flattening produces the column name {name!r} twice")
                names.add(name)
                cols.append(F.col(".".join(f"`{x}`" for x in p)).alias(name))

    walk(df.schema, [])
    return df.select(*cols)


def relationalize(df: DataFrame, keys: list[str], root: str = "root", sep: str = ".") -> dict[str, DataFrame]:
    """Split nested records into flat tables linked by the root key.

    The root table holds every non-array field, flattened (two paths that
    flatten to one name raise).  Each array field
    becomes a child table ``<root>_<path>`` with the root key, a 0-based
    index per array level (``idx``, ``idx_1``, ...) and the element, itself
    flattened when it is a struct.  Empty and NULL arrays give no child rows.
    """
    tables: dict[str, DataFrame] = {}
    scalars = []
    arrays = []

    def walk(dtype: T.StructType, parts: list[str]):
        for f in dtype.fields:
            p = parts + [f.name]
            if isinstance(f.dataType, T.StructType):
                walk(f.dataType, p)
            elif isinstance(f.dataType, T.ArrayType) and f.name not in keys:
                arrays.append((p, f.dataType))
            else:
                scalars.append(p)

    walk(df.schema, [])

    def ref(p: list[str]):
        return F.col(".".join(f"`{x}`" for x in p))

    names = [sep.join(p) for p in scalars]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"flattening produces these column names twice: {clashes}")
    tables[root] = df.select(*[ref(p).alias(sep.join(p)) for p in scalars])
    for p, atype in arrays:
        name = f"{root}_{'_'.join(p)}".replace(".", "_")
        child = df.select(*[F.col(k) for k in keys], F.posexplode(ref(p)).alias("idx", "value"))
        level = 0
        etype = atype.elementType
        while isinstance(etype, T.ArrayType):
            level += 1
            child = child.select(
                "*", F.posexplode("value").alias(f"idx_{level}", "_inner")
            ).drop("value").withColumnRenamed("_inner", "value")
            etype = etype.elementType
        if isinstance(etype, T.StructType):
            child = child.select(*[c for c in child.columns if c != "value"], "value.*")
        tables[name] = child
    return tables
