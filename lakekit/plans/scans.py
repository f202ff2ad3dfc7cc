"""Scanned documents (``ocr_blocks``: PAGE, LINE and WORD blocks per image).

A scan's text is its LINE blocks in reading order, each followed by a
newline.  From it the jobs extract personal-data entities, link medical
phrases to coded concepts, and build and read back one stored record per
scan.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.text import EMAIL_PATTERN, PHONE_PATTERN, find_all
from lakekit.operators.cdc import merge_changes
from lakekit.operators.concepts import code_concepts, concept_dictionary
from lakekit.operators.enrich import enrich_batches
from lakekit.session import work_dir
from lakekit.sources import read_table

# Medical concept dictionary: (phrase, category, code).
MEDICAL_CONCEPTS = [
    ("hipertensión arterial", "MEDICAL_CONDITION", "I10"),
    ("diabetes tipo 2", "MEDICAL_CONDITION", "E11"),
    ("asma bronquial", "MEDICAL_CONDITION", "J45"),
    ("cefalea", "MEDICAL_CONDITION", "R51"),
    ("dolor abdominal", "MEDICAL_CONDITION", "R10"),
    ("fiebre", "MEDICAL_CONDITION", "R50"),
    ("ibuprofeno", "MEDICATION", None),
    ("penicilina", "MEDICATION", None),
]
ENTITY_PATTERNS = [("EMAIL", EMAIL_PATTERN), ("PHONE", PHONE_PATTERN)]


def assemble_lines(blocks: DataFrame) -> DataFrame:
    """(image_id, full_text, n_lines) for every scan, scans without LINE blocks included.

    Repeated copies of a block collapse in the per-scan set; LINE texts are
    ordered by position and each followed by a newline (NULL text counts as '').
    """
    line = F.when(F.col("block_type") == "LINE", F.struct(F.col("position"), F.coalesce("text", F.lit("")).alias("text")))
    per_scan = blocks.groupBy("image_id").agg(F.array_sort(F.collect_set(line)).alias("lines"))
    return per_scan.select(
        "image_id",
        F.array_join(F.transform("lines", lambda l: F.concat(l["text"], F.lit("\n"))), "").alias("full_text"),
        F.size("lines").cast("int").alias("n_lines"),
    )


def scan_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_lines(read_table(spark, data_dir, "ocr_blocks"))


def block_line_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_texts(spark, data_dir)


def _numbered(kind: str, found):
    return F.transform(
        found, lambda m, i: F.struct(F.lit(kind).alias("entity_type"), (i + 1).cast("int").alias("ordinal"), m.alias("entity_text"))
    )


def entity_array(text: str = "full_text"):
    """[struct(entity_type, ordinal, entity_text)]: EMAIL then PHONE, 1-based order per type."""
    return F.concat(*[_numbered(kind, find_all(text, pattern)) for kind, pattern in ENTITY_PATTERNS])


def scan_entity_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per e-mail or phone match in a scan's text."""
    texts = scan_texts(spark, data_dir)
    return texts.select("image_id", F.explode(entity_array()).alias("e")).select(
        "image_id", "e.entity_type", "e.ordinal", "e.entity_text"
    )


def entity_outer_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entity, and one row of NULLs for a scan without any."""
    texts = scan_texts(spark, data_dir)
    return texts.select("image_id", F.explode_outer(entity_array()).alias("e")).select(
        "image_id", "e.entity_type", "e.ordinal", "e.entity_text"
    )


def concept_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary phrases found in each scan's text, with category and code."""
    texts = scan_texts(spark, data_dir)
    return code_concepts(texts, "image_id", "full_text", concept_dictionary(spark, MEDICAL_CONCEPTS)).select(
        "image_id", "start", "phrase", "category", "code"
    )


def identity_translator() -> Callable[[pd.Series], pd.Series]:
    """Default translator: returns the text unchanged (plug a real model in through the same shape)."""

    def translate(texts: pd.Series) -> pd.Series:
        return texts

    return translate


def document_records(
    spark: SparkSession,
    blocks: DataFrame,
    location_prefix: str,
    processed_at: str,
    translator: Callable[[], Callable[[pd.Series], pd.Series]] = identity_translator,
) -> DataFrame:
    """One record per scan: text, entities of the original text, translation, concepts of the
    translation (as JSON text) and file location."""
    texts = assemble_lines(blocks)
    # Stored, because the translations are read twice and models are slow.
    stored = work_dir(spark, "translated_scans")
    enrich_batches(texts, translator, "full_text", "translated_text string", batch_size=20).write.parquet(stored)
    translated = spark.read.parquet(stored)
    concepts = code_concepts(translated, "image_id", "translated_text", concept_dictionary(spark, MEDICAL_CONCEPTS))
    per_doc = concepts.groupBy("image_id").agg(
        F.to_json(F.array_sort(F.collect_list(F.struct("start", "phrase", "category", "code")))).alias("concepts")
    )
    return (
        translated.select(
            "image_id",
            "full_text",
            F.to_json(entity_array()).alias("entities"),
            "translated_text",
            F.col("error").alias("translation_error"),
        )
        .join(per_doc, "image_id", "left")
        .select(
            "image_id",
            "full_text",
            "entities",
            "translated_text",
            "translation_error",
            F.coalesce("concepts", F.lit("[]")).alias("concepts"),
            F.concat(F.lit(location_prefix.rstrip("/") + "/"), F.col("image_id")).alias("location"),
            F.to_timestamp(F.lit(processed_at)).alias("processed_at"),
        )
    )


def upsert_records(spark: SparkSession, records: DataFrame, store: str) -> str:
    """Upsert records by image id into a new snapshot folder; the newest processing wins."""
    merged = merge_changes(None, records, ["image_id"], ["processed_at"])
    merged.write.parquet(store)
    return store


def scan_document_records(spark: SparkSession, data_dir: str, location_prefix: str = "scans") -> DataFrame:
    """Build and store one record per scan; returns the stored records."""
    records = document_records(spark, read_table(spark, data_dir, "ocr_blocks"), location_prefix, "2024-04-01 00:00:00")
    store = upsert_records(spark, records, work_dir(spark, "scan_records"))
    return spark.read.parquet(store)


ENTITY_JSON = "array<struct<entity_type:string,ordinal:int,entity_text:string>>"
CONCEPT_JSON = "array<struct<start:int,phrase:string,category:string,code:string>>"


def document_entities(records: DataFrame) -> DataFrame:
    """Both kinds of entity per stored record: GENERAL (e-mail, phone) and MEDICAL (concepts).

    A record with neither gives one row of NULLs, so every document is listed.
    """
    general = F.transform(
        F.from_json("entities", ENTITY_JSON),
        lambda e: F.struct(F.lit("GENERAL").alias("kind"), e["entity_type"].alias("entity_type"), e["entity_text"].alias("entity_text"), F.lit(None).cast("string").alias("code")),
    )
    medical = F.transform(
        F.from_json("concepts", CONCEPT_JSON),
        lambda c: F.struct(F.lit("MEDICAL").alias("kind"), c["category"].alias("entity_type"), c["phrase"].alias("entity_text"), c["code"].alias("code")),
    )
    both = F.concat(F.coalesce(general, F.array()), F.coalesce(medical, F.array()))
    return records.select("image_id", "location", F.explode_outer(both).alias("e")).select(
        "image_id", "location", "e.kind", "e.entity_type", "e.entity_text", "e.code"
    )


def scan_document_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scan records, read them back and list their entities for review."""
    records = scan_document_records(spark, data_dir)
    return document_entities(records)


# ---------------------------------------------------------------- DuckDB statements of the results

_TEXTS = """(SELECT image_id,
    coalesce(string_agg(coalesce(text, '') || chr(10), '' ORDER BY position) FILTER (WHERE block_type = 'LINE'), '') AS full_text,
    CAST(count(*) FILTER (WHERE block_type = 'LINE') AS INTEGER) AS n_lines
  FROM (SELECT DISTINCT image_id, position, block_type, text FROM ocr_blocks) GROUP BY image_id)"""

BLOCK_LINE_ASSEMBLY_SQL = f"SELECT image_id, full_text, n_lines FROM {_TEXTS}"

_ENTS = f"""(SELECT image_id, e.entity_type, CAST(e.ordinal AS INTEGER) AS ordinal, e.entity_text FROM (
  SELECT image_id, unnest(
    list_transform(regexp_extract_all(full_text, '[\\p{{L}}\\p{{Nd}}._%+-]+@[A-Za-z0-9-]+(?:\\.[A-Za-z0-9-]+)+'),
                   lambda m, i: {{'entity_type': 'EMAIL', 'ordinal': i, 'entity_text': m}}) ||
    list_transform(regexp_extract_all(full_text, '\\+[0-9]{{2}} [0-9]{{3}} [0-9]{{4}}'),
                   lambda m, i: {{'entity_type': 'PHONE', 'ordinal': i, 'entity_text': m}})) AS e
  FROM {_TEXTS}))"""

SCAN_ENTITY_EXTRACTION_SQL = f"SELECT image_id, entity_type, ordinal, entity_text FROM {_ENTS}"

ENTITY_OUTER_EXPAND_SQL = f"""
SELECT t.image_id, x.entity_type, x.ordinal, x.entity_text
FROM {_TEXTS} t LEFT JOIN {_ENTS} x ON t.image_id = x.image_id
"""


def _concept_values() -> str:
    def q(v):
        return "NULL" if v is None else "'" + v.replace("'", "''") + "'"

    return ", ".join(f"({q(p)}, {q(c)}, {q(k)})" for p, c, k in MEDICAL_CONCEPTS)


CONCEPT_CODING_SQL = f"""
WITH d AS (SELECT phrase, category, code, array_to_string(list_transform(regexp_extract_all(phrase, '[\\p{{L}}\\p{{Nd}}]+'), lambda t: lower(t)), ' ') AS gram,
                  len(regexp_extract_all(phrase, '[\\p{{L}}\\p{{Nd}}]+')) AS n
           FROM (VALUES {_concept_values()}) v(phrase, category, code)),
t AS (SELECT image_id, list_transform(regexp_extract_all(full_text, '[\\p{{L}}\\p{{Nd}}]+'), lambda x: lower(x)) AS toks FROM {_TEXTS}),
g AS (SELECT image_id, toks, unnest(range(len(toks))) AS start FROM t)
SELECT g.image_id, CAST(g.start AS INTEGER) AS start, d.phrase, d.category, d.code
FROM g JOIN d ON g.start + d.n <= len(g.toks) AND array_to_string(g.toks[g.start + 1 : g.start + d.n], ' ') = d.gram
"""
