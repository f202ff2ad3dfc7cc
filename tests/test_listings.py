import pytest


def test_mixed_top_level_fields():
    from lakekit.operators.nested import mixed_top_level_fields

    schema = "OBJECT<`$oid`: STRING, a: VARIANT, b: OBJECT<c: VARIANT, d: DECIMAL(3,1)>, `list.name`: VARIANT>"
    assert mixed_top_level_fields(schema) == ["a", "list.name"]
    assert mixed_top_level_fields("VARIANT") == []
