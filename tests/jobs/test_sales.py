"""Test the sales jobs whose expected results cannot be expressed in SQL."""

import json
import math
import operator
import re
import unicodedata
import zlib
from collections import defaultdict

import pytest

from reshelve.jobs import catalog, enrichment, selection, verification
from tests.helpers import assert_same_rows, frozen, collect_records, table, words


def get_field_value(path, scope):
    """Resolve a dotted field path.

    `scope` maps '' to the document and each enclosing array's path to its current element.
    """
    value, prefix = scope[""], []
    for name in path.split("."):
        prefix.append(name)
        value = scope.get(
            ".".join(prefix), value.get(name) if isinstance(value, dict) else None
        )
    return value


def matches(clause, scope):
    """Evaluate a query on one document. Every clause is visited, so unsupported clauses raise."""
    if clause == {}:
        return True
    ((clause_type, body),) = clause.items()
    if clause_type == "match_all":
        return True
    if clause_type == "bool":
        must, must_not, should = (
            [
                matches(c, scope)
                for c in (clauses if isinstance(clauses, list) else [clauses])
            ]
            for clauses in (
                body.get(name, []) for name in ("must", "must_not", "should")
            )
        )
        return (
            all(must)
            and not any(must_not)
            and (bool(must) or not should or any(should))
        )
    if clause_type == "nested":
        matches(body["query"], {"": {}})
        nested = get_field_value(body["path"], scope)
        elements = (
            [e for e in nested if e is not None] if isinstance(nested, list) else []
        )
        return any(matches(body["query"], scope | {body["path"]: e}) for e in elements)
    ((path, operand),) = body.items()
    value = get_field_value(path, scope)
    range_ops = {
        "gt": operator.gt,
        "gte": operator.ge,
        "lt": operator.lt,
        "lte": operator.le,
    }
    return {
        "term": lambda: value == operand,
        "range": lambda: type(value) is int
        and all(range_ops[op](value, operand[op]) for op in operand),
        "match": lambda: isinstance(value, str)
        and bool(set(words(value)) & set(words(operand))),
    }[clause_type]()


def iter_plan_matches(data_dir):
    """Yield (plan, matching ids) for each plan with a query. Ids are None for an invalid query."""
    sales = table(data_dir, "sale_docs")
    for plan in table(data_dir, "migration_plans"):
        if plan["search_query"] is None:
            continue
        try:
            query = json.loads(plan["search_query"])
            query = query.get("query", query)
            matches(query, {"": {}})
        except (AttributeError, KeyError, ValueError):
            yield plan, None
        else:
            yield plan, sorted(
                sale["_id"] for sale in sales if matches(query, {"": sale})
            )


def test_select_by_stored_queries(spark, data_dir):
    expected = [
        (plan["plan_id"], doc_id)
        for plan, ids in iter_plan_matches(data_dir)
        for doc_id in ([None] if ids is None else ids)
    ]
    assert_same_rows(
        selection.select_by_stored_queries(spark, data_dir).collect(), expected
    )


def test_run_query_plans(spark, sample_dir):
    existing_ids = {sale["_id"] for sale in table(sample_dir, "target_docs")}
    expected = []
    for plan, ids in iter_plan_matches(sample_dir):
        assert plan["with_scroll"] and plan["bulk_action"] == "index"
        if ids is None:
            expected.append((plan["plan_id"], "bad_query", *[None] * 5))
        else:
            expected.append(
                (
                    plan["plan_id"],
                    "done",
                    len(ids),
                    0,
                    0,
                    len(ids),
                    len({*existing_ids, *ids}),
                )
            )
    assert_same_rows(catalog.run_query_plans(spark, sample_dir).collect(), expected)


def test_page_by_relevance(spark, data_dir):
    titles = {
        sale["_id"]: words(sale["title"]) for sale in table(data_dir, "sale_docs")
    }
    lengths = [len(title) for title in titles.values() if title]
    scores = defaultdict(float)
    for term in ("lagoon", "spa", "île"):
        matching_titles = {
            doc_id: title for doc_id, title in titles.items() if term in title
        }
        idf = math.log((len(lengths) + 1) / (len(matching_titles) + 0.5))
        for doc_id, title in matching_titles.items():
            norm = 0.25 + 0.75 * len(title) * len(lengths) / sum(lengths)
            scores[doc_id] += (
                idf * 2.2 * title.count(term) / (title.count(term) + 1.2 * norm)
            )
    expected_ids = sorted(scores, key=lambda doc_id: (-scores[doc_id], doc_id))[20:40]

    page_df = selection.page_by_relevance(spark, data_dir, page_no=1, page_size=20)
    rows = page_df.orderBy("hit_no").collect()
    assert [(row.hit_no, row["_id"]) for row in rows] == list(
        enumerate(expected_ids, start=21)
    )
    assert [row.score for row in rows] == pytest.approx(
        [scores[doc_id] for doc_id in expected_ids]
    )


def test_map_documents(spark, data_dir):
    def slugify(title):
        decomposed = unicodedata.normalize("NFKD", title or "")
        normalized = "".join(
            c for c in decomposed if unicodedata.category(c) != "Mn"
        ).lower()
        return re.sub("[^a-z0-9]+", "-", normalized).strip("-") or "untitled"

    assert slugify(" Île & Café") == "ile-cafe"
    expected = [
        s | {"slug": f"{slugify(s['title'])}~{s['_id']}"}
        for s in table(data_dir, "sale_docs")
    ]
    assert_same_rows(
        collect_records(enrichment.map_documents(spark, data_dir)), expected
    )


def test_learn_missing_tags(spark, data_dir):
    sales, expected = table(data_dir, "sale_docs"), []
    for sale in sales:
        tag = (sale["meta"] or {}).get("tag")
        role = "test" if zlib.crc32(sale["_id"].encode()) % 5 == 0 else "train"
        expected.append((sale["_id"], "fill" if tag is None else role, tag))
    rows = enrichment.learn_missing_tags(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)

    train_labels = [row.known_tag for row in rows if row.role == "train"]
    assert {row.predicted_tag for row in rows} <= set(train_labels)
    titles = {sale["_id"]: sale["title"] for sale in sales}
    title_predictions = {(titles[row["_id"]], row.predicted_tag) for row in rows}
    assert len(title_predictions) == len(set(titles.values()))
    if len(train_labels) >= 500:
        is_correct = [
            row.predicted_tag == row.known_tag for row in rows if row.role == "test"
        ]
        assert sum(is_correct) >= 0.7 * len(is_correct)


def test_compare_group_checksums(spark, data_dir):
    groups = defaultdict(lambda: (set(), set()))
    for side, name in enumerate(["sale_docs", "target_docs"]):
        for sale in table(data_dir, name):
            groups[sale["provider_id"]][side].add(frozen(sale))
    rows = verification.compare_group_checksums(spark, data_dir).collect()
    expected = [
        (key, len(source), len(target), source == target)
        for key, (source, target) in groups.items()
    ]
    assert_same_rows([(*row[:3], row.in_sync) for row in rows], expected)
    for row in rows:
        assert row.in_sync == (row.source_digest == row.target_digest)
        assert (row.source_digest is None) == (row.source_count == 0)
        assert (row.target_digest is None) == (row.target_count == 0)
