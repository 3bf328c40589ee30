"""Hand-written cases of exports, names and parameters that were once misread."""

import pytest

from traction import __main__ as cli
from traction.functions.expressions import sort_rows, to_utc
from traction.operators import metrics
from traction.plans import queries
from traction.sources import files
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField("a", StringType()), StructField("b", LongType()), StructField("c", StringType())])


def test_name_lists_as_object_or_array(spark, tmp_path):
    for text in ('["Acme ", "B"]', '{"excluded_companies": ["Acme ", "B"]}'):
        (tmp_path / "names.json").write_text(text)
        assert {r.name_key for r in files.read_exclusion_list(spark, str(tmp_path / "names.json")).collect()} == {"acme", "b"}


def test_an_empty_child_table_keeps_its_row(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,)], "company_id long")
    got = {r.child_table: (r.child_rows, r.accounts, r.max_per_account) for r in metrics.children_per_account(
        {"full": rows, "none": rows.limit(0)}).collect()}
    assert got == {"full": (3, 2, 2), "none": (0, 0, None)}


def test_offsets_without_a_colon(spark):
    df = spark.createDataFrame([("2025-11-15T10:00:00+0200",), ("2025-11-15T08:00:00Z",)], "t string")
    assert len({r[0] for r in df.select(to_utc("t")).collect()} - {None}) == 1


def test_ties_are_sorted_by_the_other_columns(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "n int, x string")
    assert [r.x for r in sort_rows(df, [("n", False)]).collect()] == ["c", "a", "b"]


def test_command_line_values_follow_the_annotations():
    assert cli._value("1001", "Sequence[int] | None") == [1001]
    assert cli._value("test", "Sequence[str]") == ["test"]
    assert cli._value("5", "int") == 5 and cli._value("true", "bool") is True and cli._value("2025-01-01", "str | None") == "2025-01-01"
