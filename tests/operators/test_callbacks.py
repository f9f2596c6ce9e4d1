import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from reshelve.operators import callbacks, python_rows, schemaless
from tests.helpers import collect_tuples


@pytest.fixture
def documents(spark):
    return spark.createDataFrame([(str(n), n) for n in range(6)], "_id string, id long")


def test_callback_can_drop_keep_rekey_and_split_documents(documents):
    def callback(body, doc_id):
        children = [None, {"_id": "own", "id": 1}, {"id": 2**62}, {}]
        return [None, {}, [], {"id": 99, "_id": "ignored"}, [{"id": 44}], children][
            body["id"]
        ]

    result_df = callbacks.flat_map_documents(documents, callback, "id long")
    assert collect_tuples(result_df.where("_empty"), "_origin") == {
        ("0",),
        ("1",),
        ("2",),
    }
    assert collect_tuples(
        result_df.where("NOT _empty"), "_origin", "_position", "_id", "id", "_reason"
    ) == {
        ("3", -1, "3", 99, None),
        ("4", 0, "44", 44, None),
        ("5", 1, "own", 1, None),
        ("5", 2, str(2**62), 2**62, None),
        ("5", 3, None, None, "missing_id"),
    }
    assert result_df.where("_first").count() == 6


def test_rejects_non_callable_callback(documents):
    with pytest.raises(TypeError):
        callbacks.map_documents(documents, "upper", "id long")


@pytest.mark.parametrize("result", [0, "text", [{"id": 1}]])
def test_invalid_callback_return_type_raises(documents, result):
    with pytest.raises(PythonException, match="the callback returned"):
        callbacks.map_documents(
            documents, lambda body, doc_id: result, "id long"
        ).collect()


def test_single_row_can_expand_beyond_batch_size(spark):
    count = python_rows.RESULTS_PER_BATCH + 5
    expanded_df = python_rows.expand_rows(
        spark.range(2), lambda _: zip(range(count)), ["id"], "n int", ["id"]
    )
    assert collect_tuples(expanded_df) == {
        (row_id, n) for row_id in range(2) for n in range(count)
    }


def test_to_python_matches_arrow_to_pylist():
    values = [
        {"l": [{"n": 2**63 - 1, "s": "é"}, None, {"n": None}]},
        None,
        {"l": []},
        {"l": None},
        {"l": [{"s": ""}]},
    ]
    array = pa.array(values)
    for array_slice in (array, array[1:], array[2:2]):
        assert python_rows.to_python(array_slice) == array_slice.to_pylist()


def test_replace_in_keys_handles_deeply_nested_json(spark):
    rows = [
        (str(depth), '{"a.b":' * depth + "1" + "}" * depth) for depth in (1200, 200_000)
    ]
    documents = spark.createDataFrame(rows, "_id string, _source string")
    renamed_df = schemaless.replace_in_keys(documents, ".", "_", ["_id"])
    assert collect_tuples(renamed_df, "n_renamed", "_reason") == {
        (1200, None),
        (200_000, None),
    }
