import pytest
from pyspark.sql.types import StructType

from reshelve.errors import SchemaConflictError
from reshelve.functions import nested, schemas

pytestmark = pytest.mark.usefixtures("spark")
ddl = StructType.fromDDL


def test_merge_schemas_overrides_by_name_and_appends_new_fields():
    source = ddl(
        "id int, meta struct<rank: string, tag: string>, l array<struct<a: int>>"
    )
    patch = ddl(
        "added boolean, l array<struct<b: int>>, meta struct<note: string, rank: int>, id bigint"
    )
    assert schemas.merge_schemas(source, patch) == ddl(
        """id bigint, meta struct<rank: int, tag: string, note: string>,
           l array<struct<a: int, b: int>>, added boolean"""
    )
    assert schemas.find_type_conflicts(source, patch) == ["id", "meta.rank"]


def test_conform_to_schema_matches_fields_by_name_and_preserves_null_structs(spark):
    documents = spark.createDataFrame(
        [([(1, "x"), None],)], "l array<struct<a: int, `b.c`: string>>"
    )
    converted = schemas.conform_to_schema(
        documents, ddl("l array<struct<`b.c`: string, new: int, a: string>>")
    )
    assert converted.first().l == [("x", None, "1"), None]


@pytest.mark.parametrize(
    "old, value, misfit",
    [
        ("string", " +7 ", None),
        ("string", None, None),
        ("string", "3.5", "l.n"),
        ("string", "2147483648", "l.n"),
        ("double", 3.0, None),
        ("double", 3.5, "l.n"),
        ("bigint", 2**31, "l.n"),
    ],
)
def test_first_type_mismatch_reports_path_of_lossy_cast(spark, old, value, misfit):
    documents = spark.createDataFrame(
        [([None, (value,)],)], f"l array<struct<n: {old}>>"
    )
    mismatch_path = schemas.first_type_mismatch(
        documents, ddl("l array<struct<n: int>>")
    )
    assert documents.select(mismatch_path).first()[0] == misfit


def test_conform_to_schema_rejects_array_to_scalar_cast(spark):
    with pytest.raises(SchemaConflictError):
        schemas.conform_to_schema(
            spark.createDataFrame([], "l array<int>"), ddl("l string")
        )


def test_select_and_drop_nested_fields(spark):
    schema = "_id string, meta struct<tag: string>, l array<struct<a: int, b: int>>"
    documents = spark.createDataFrame([("1", ("x",), [(1, 2), None])], schema)
    selected = nested.select_fields(documents, ["l.b", "nowhere", "meta.tag.deeper"])
    dropped = nested.drop_fields(documents, ["l.a", "nowhere", "meta.tag"])
    assert (
        selected.dtypes
        == dropped.dtypes
        == [("_id", "string"), ("l", "array<struct<b:int>>")]
    )
    assert selected.collect() == dropped.collect() == [("1", [(2,), None])]
