"""Test the five basic migrations on a small synthetic dataset with hand-computed results."""

import pytest

from reshelve.jobs import dumps, migrations, selection, splits, versions
from tests import awkward_tables
from tests.helpers import collect_tuples


def unit(unit_id, market, state, *locales):
    return {"id": unit_id, "bu": market, "active": state, "locales": list(locales)}


def locale(images, *criteria):
    criteria_filters = [
        dict(zip(("name", "code", "label"), criterion)) for criterion in criteria
    ]
    return {"images": list(images), "criteria_filters": criteria_filters}


FRENCH_LOCALE = locale("ab", ("c.pe", "Half board", "HB"), ("_c.de", "R1", "North"))
UNITS = {
    1: [
        unit(
            11,
            "fr",
            "published",
            FRENCH_LOCALE,
            locale("c", ("c.pe", "Full board", "FB")),
        ),
        unit(12, "uk", "draft", locale("", ("c.th", "T", "Theme"))),
    ],
    2: [unit(21, "de", "published", locale("d", ("c.pe", "HB", "Half board")))],
    3: [unit(31, "br", "draft")],
    4: [],
    5: [unit(51, "it", None, locale("efg"))],
    6: [unit(61, "xx", "Published")],
    100001: [unit(71, "fr", "published")],
}
HISTORIES = {2: [{"code": 1, "label": "v1"}], 5: [{"code": 7, "label": "other"}]}
QUERIES = [
    '{"size":5}',
    '{"_source":["title"]}',
    '{"query":{"term":{"id":2}},"sort":["_score"]}',
]


@pytest.fixture(scope="module")
def tables(sample_dir, tmp_path_factory):
    rows = {
        "sale_docs": [
            {"_id": str(n), "id": n, "bus": units, "tech_histo": HISTORIES.get(n)}
            for n, units in UNITS.items()
        ],
        "raw_docs": [
            {"_index": "i", "_type": "t", "_id": "10", "_source": '{"foo":"d"}'}
        ],
        "migration_plans": [
            {"plan_id": n, "search_query": q} for n, q in enumerate(QUERIES)
        ],
    }
    empty_tables = dict.fromkeys(awkward_tables.rows(), [])
    return awkward_tables.write(
        empty_tables | rows, sample_dir, tmp_path_factory.mktemp("examples")
    )


def test_stamp_fields_in_place(spark, tables):
    expected_json = '{"foo":"d","far":"FAAAAAAR10","DT":"2024-01-01 00:00:00"}'
    assert collect_tuples(dumps.stamp_fields_in_place(spark, tables), "_source") == {
        (expected_json,)
    }


def test_copy_unpublished_sales(spark, tables):
    assert collect_tuples(migrations.copy_unpublished_sales(spark, tables), "id") == {
        (1,),
        (3,),
        (5,),
    }


def test_add_image_counts(spark, tables):
    counts = dict(
        collect_tuples(
            migrations.add_image_counts(spark, tables), "id", "bus.nr_of_images"
        )
    )
    assert counts == {
        1: (2, 0),
        2: (1,),
        3: (0,),
        4: (),
        5: (3,),
        6: (0,),
        100001: (0,),
    }


def test_rewrite_criteria_once(spark, tables):
    criteria_expr = "flatten(flatten(bus.locales).criteria_filters)"
    sales_df = versions.rewrite_criteria_once(spark, tables)
    expected_criteria = (
        ("c.pe", "HB", "Half board"),
        ("_c_de", "R1", "North"),
        ("c.pe", "FB", "Full board"),
        ("c.th", "T", "Theme"),
    )
    assert collect_tuples(
        sales_df.selectExpr("id", "tech_histo.code", criteria_expr)
    ) == {
        (1, (1,), expected_criteria),
        (2, (1,), (("c.pe", "HB", "Half board"),)),
        (5, (7, 1), ()),
        *((n, (1,), ()) for n in (3, 4, 6, 100001)),
    }


def test_split_sales_by_unit(spark, tables):
    units = dict(
        collect_tuples(splits.split_sales_by_unit(spark, tables), "_id", "bus.oldId")
    )
    assert units == {"1": 11, "100001": 71, "800002": 21, "200005": 51}
    assert collect_tuples(splits.migration_counts(spark, tables)) == {
        (7, 5, 2, 6, 1, 1, 4)
    }


def test_request_options_without_query_are_rejected(spark, tables):
    selected_df = selection.select_by_stored_queries(spark, tables)
    assert collect_tuples(selected_df) == {(0, None), (1, None), (2, "2")}
