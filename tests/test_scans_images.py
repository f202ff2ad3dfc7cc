import pytest

from lakekit.operators.concepts import code_concepts, concept_dictionary
from lakekit.plans import images, scans
from tests.conftest import assert_matches_sql

CASES = [
    ("block_line_assembly", scans.block_line_assembly, scans.BLOCK_LINE_ASSEMBLY_SQL),
    ("scan_entity_extraction", scans.scan_entity_extraction, scans.SCAN_ENTITY_EXTRACTION_SQL),
    ("entity_outer_expand", scans.entity_outer_expand, scans.ENTITY_OUTER_EXPAND_SQL),
    ("concept_coding", scans.concept_coding, scans.CONCEPT_CODING_SQL),
    ("image_label_confidence", images.image_label_confidence, images.IMAGE_LABEL_CONFIDENCE_SQL),
    ("image_path_parts", images.image_path_parts, images.IMAGE_PATH_PARTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_scan_and_image_jobs_match_sql(spark, small_dir, odd_dir, name, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_line_assembly_order_copies_and_empty(spark):
    blocks = spark.createDataFrame(
        [("a", 2, "LINE", "dos"), ("a", 1, "LINE", "uno"), ("a", 1, "LINE", "uno"), ("a", 0, "PAGE", None), ("a", 3, "LINE", None), ("b", 0, "WORD", "x")],
        "image_id string, position int, block_type string, text string",
    )
    got = {r.image_id: (r.full_text, r.n_lines) for r in scans.assemble_lines(blocks).collect()}
    assert got == {"a": ("uno\ndos\n\n", 3), "b": ("", 0)}


def test_concepts_match_consecutive_tokens(spark):
    docs = spark.createDataFrame([("d1", "Paciente con Diabetes tipo 2, fiebre y diabetes tipo 3."), ("d2", ""), ("d3", None)], "id string, t string")
    d = concept_dictionary(spark, scans.MEDICAL_CONCEPTS)
    got = sorted((r.id, r.start, r.phrase) for r in code_concepts(docs, "id", "t", d).collect())
    assert got == [("d1", 2, "diabetes tipo 2"), ("d1", 5, "fiebre")]


def test_records_round_trip_to_entities(spark, small_dir):
    records = scans.scan_document_records(spark, small_dir)
    n_scans = spark.read.parquet(f"{small_dir}/ocr_blocks.parquet").select("image_id").distinct().count()
    assert records.count() == n_scans
    ents = scans.document_entities(records)
    assert ents.select("image_id").distinct().count() == n_scans
    n_general = scans.scan_entity_extraction(spark, small_dir).count()
    n_medical = scans.concept_coding(spark, small_dir).count()
    assert ents.filter("kind = 'GENERAL'").count() == n_general
    assert ents.filter("kind = 'MEDICAL'").count() == n_medical
