"""Generate small test tables with many edge cases.

All rows are synthetic, and the malformed JSON is intentional.
"""

import json
import random
from datetime import datetime, timedelta
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

MAX_LONG = 2**63 - 1
# Just before the one-hour daylight-saving gap in the test session's time zone.
START = datetime(2024, 3, 10, 1, 59)

IDS = [
    *map(str, range(1, 25)),
    "100001",
    "200001",
    "07",
    " 7",
    "A",
    "a",
    "",
    'q"\\',
    "é",
    "￿",
    "🌴",
]
NUMBERS = [
    0,
    1,
    2,
    3,
    7,
    100_001,
    100_002,
    200_001,
    800_003,
    -100_000,
    MAX_LONG,
    MAX_LONG - 100_000,
]
TITLES = [
    "",
    " ",
    " Île & Café",
    "ÎLE",
    "île",
    "spa-calm",
    "spa_day",
    "spacious",
    "Lagoon spa SPA",
    "line\nbreak\r\n ",
    'say "fjord"',
    "Chalet, FORÊT",
    "Θέα ½ ﬁn",
    "🌴",
    "nul\x00",
]
RANKS = [
    "7",
    " 7 ",
    "+4",
    "-0",
    "007",
    "",
    "3.5",
    "high",
    "2147483647",
    "2147483648",
    "7\n",
    "\t7",
    "٣",
]
MARKETS = ["fr", "fr", "uk", "it", "de", "br", "br", "BR", " fr", "xx"]
STATES = [
    "published",
    "published",
    "Published",
    "not published",
    "unpublished",
    "published_old",
    "draft",
    "",
]
CRITERIA = ["c.pe", "c.pe", "_c.de", "_c_de", "C.PE", "_c.dest"]
ACTIONS = [
    "index",
    "create",
    "create",
    "update",
    "update",
    "update",
    "delete",
    "INDEX",
    "delete ",
]
COLLECTIONS = [
    ("reviews", "review"),
    ("Reviews", "review"),
    ("mixed bag/é%", "memo"),
    ("reviews", "memo"),
    ("unlisted", "review"),
]

INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "[]",
    '[{"a":1}]',
    "7",
    '"{}"',
    "{",
    '{"a":1} x',
    '{"a":1}{"b":2}',
    '{"a":1}]',
    '{"a":1},{"b":2}',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1,}',
    '{"a":"tab\there"}',
]
VALID_JSON_OBJECTS = [
    "{}",
    " { } ",
    '{"id":1,"id":"2","tags":"x","tags":[1]}',
    '{"id":9007199254740993,"score":0.1234567890123456789012,"far":5,"DT":null,"dt":1}',
    '{"id":9223372036854775808,"tags":[12345678901234567890,1.0,1e2,-0,true,null,[1],{},""]}',
    '{"id":"-12","score":"-1.50","verified":"false","posted":"2024-03-10 02:30:00","remark":""}',
    '{"id":"+1"}',
    '{"id":" 1"}',
    '{"id":"1\\n"}',
    '{"id":1.0}',
    '{"id":true}',
    '{"ID":"x","Tags":"x"}',
    '{"score":"1e3"}',
    '{"score":".5"}',
    '{"score":"NaN"}',
    '{"score":1e3}',
    '{"score":354.0}',
    '{"score":[1]}',
    '{"verified":1}',
    '{"verified":"True"}',
    '{"verified":true,"remark":5}',
    '{"remark":{"a":1}}',
    '{"posted":"2023-02-30 10:00:00"}',
    '{"posted":"2023-02-03 24:00:00"}',
    '{"posted":"2023-2-3 1:00:00"}',
    '{"posted":1700000000}',
    '{"posted":"2023-02-03 10:00:60"}',
    '{"tags":null}',
    '{"tags":{}}',
    '{"tags":[]}',
    '{"tags":false}',
    '{"tags":2.5}',
    '{"a.b":1,"a_b":{"c.d":2},"x.y_z":{"p.q":1},"x_y.z":2,"l":[{"m.n":[{"o.p":null}]}]}',
    '{"":{"":1},"a/b":{"~":[[1,2.5],[]]},"0":"zero","remark":"\\u00e9\\ud83c\\udf34"}',
    '{"place":{"town":"x","zip":7,"geo":{"lat":1,"lon":"2"}},"score":[1,"2",[3.5,null]]}',
    '{"place":[{"town":5,"new":{"deep":1}},"text",null],"free":{"any":1},"id":{"a":1}}',
    '{"place":{"geo":{}}}',
    '{"place":{"geo":null}}',
    '{"place":7}',
    '{"place":{"geo":{"lat":2,"lat":3}}}',
    '{"state":"cancelled","legs":[{"id":1}]}',
    '{"state":"Cancelled","legs":[]}',
    '{"legs":{"id":1},"_id":"x"}',
    '{"legs":[7,{"_id":"a","id":1},null,{"_id":null,"id":2},'
    '{"_id":true,"id":1.0},{},{"_id":""},[{}]]}',
    '{"index":{"_id":"1"}}',
    '{"delete":{"_id":"1"}}',
]
MAPPING = {
    "properties": {
        "id": {"type": "long"},
        "score": {"type": "double"},
        "verified": {"type": "boolean"},
        "posted": {"type": "date", "formats": ["a", {"b": 1}, "c"]},
        "free": {"type": "object"},
        "a/b": {"properties": {"~": {"type": "long"}}},
        "place": {
            "type": "nested",
            "properties": {"town": {"type": "string"}, "geo": {"properties": {}}},
        },
    }
}
PATCHES = [
    "{}",
    "[1]",
    '{"properties":',
    '{"dynamic":false,"boost":1.5,"none":null,"empty":{}}',
    '{"properties":{"posted":{"formats":["z",{"c":2}]},"id":7,'
    '"place":{"type":{"x":[]}},"n/~":{"type":"long"}}}',
]
QUERIES = [
    {},
    {"query": {}},
    {"query": {"match_all": {}}},
    {"match": {"title": "chalet ÎLE"}},
    {"match": {"title": "&"}},
    {"term": {"_id": "a"}},
    {"term": {"id": MAX_LONG}},
    {"term": {"bus.bu": "fr"}},
    {"term": {"Title": "ÎLE"}},
    {"range": {"id": {"gt": 1, "lte": 100_001}}},
    {"range": {"id": {"lt": 10**30}}},
    {"bool": {}},
    {"bool": {"must_not": [{"term": {"meta.tag": "beach"}}, {"term": {"nowhere": 1}}]}},
    {"bool": {"should": {"term": {"provider_id": 1}}, "must": []}},
    {
        "bool": {
            "should": {"term": {"provider_id": 1}},
            "must": {"term": {"meta.tag": "ski"}},
        }
    },
    {
        "nested": {
            "path": "bus",
            "query": {"bool": {"must_not": {"match": {"bus.active": "published"}}}},
        }
    },
    {"nested": {"path": "bus", "query": {"term": {"bus.locales.lang": "fr"}}}},
    {"nested": {"path": "bus", "query": {"term": {"meta.tag": "ski"}}}},
    {
        "nested": {
            "path": "bus",
            "query": {
                "nested": {"path": "bus.locales", "query": {"term": {"bus.bu": "uk"}}}
            },
        }
    },
    {"nested": {"path": "meta", "query": {}}},
    {"nested": {"path": "nowhere", "query": {"fuzzy": {"title": "x"}}}},
    {"bool": {"must": [{"wildcard": {"title": "*"}}]}},
    [],
]


def write(tables, schema_dir, output_dir):
    """Write rows as Parquet files using the schemas of the tables in `schema_dir`."""
    for name, records in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@cache
def rows(seed=1):
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self):
        sales = [
            {"_id": key, **self.sale()}
            for key in [*IDS, *(f"s{n}" for n in range(160))]
        ]
        changes = [self.change(seq) for seq in range(-30, 1500, 3)]
        documents = [
            {"_index": index, "_type": doc_type, "_id": str(n), "_source": text}
            for index, doc_type in COLLECTIONS
            for n, text in enumerate(
                self.sample(
                    INVALID_JSON_OBJECTS + VALID_JSON_OBJECTS,
                    len(INVALID_JSON_OBJECTS + VALID_JSON_OBJECTS),
                )
            )
            if self.random() < 0.9
        ]
        return {
            "sale_docs": sales,
            "target_docs": [
                *map(self.drifted, sales[::2]),
                {"_id": "extra", **self.sale()},
            ],
            "bulk_changes": self.redelivered(changes),
            "bulk_acks": self.redelivered(
                [ack for change in changes for ack in self.answers(change)]
            ),
            "raw_docs": documents,
            "bulk_requests": [self.request(n) for n in range(250, 0, -1)],
            "scroll_pages": self.redelivered(
                [*map(self.page, range(150)), *self.whole_scan()]
            ),
            "unit_prices": [self.price(n) for n in range(300)],
            "id_moves": self.moves(),
            "providers": [
                {
                    "provider_id": 1,
                    "provider_name": " One ",
                    "country": "fr",
                    "stars": 5,
                },
                {"provider_id": 2},
            ],
            "index_catalog": self.catalog(),
            "migration_plans": self.plans(),
            "orders": [
                {"o_orderkey": n, "o_custkey": self.maybe([1, 2, 9])}
                for n in range(-1, 8)
            ],
            "customer": [{"c_custkey": 1, "c_name": " A "}, {"c_custkey": 2}],
            "lineitem": [self.line() for _ in range(60)],
        }

    def maybe(self, choices):
        return self.or_null(self.choice(choices))

    def or_null(self, value, null_probability=0.12):
        return None if self.random() < null_probability else value

    def some(self, factory, max_items=3):
        return self.or_null(
            [self.or_null(factory()) for _ in range(self.randint(0, max_items))]
        )

    def redelivered(self, records):
        return self.sample(records + records[::7], len(records) + len(records[::7]))

    def moment(self):
        return START + timedelta(
            seconds=30 * self.randint(0, 130), microseconds=self.choice([0, 0, 1])
        )

    def edit_time(self):
        boundary_times = [
            datetime(2024, 1, 1),
            datetime(2024, 4, 1),
            datetime(2024, 3, 10, 2, 30),
            datetime(1969, 7, 1),
        ]
        return self.or_null(
            self.choice(boundary_times) - timedelta(microseconds=self.choice([0, 1]))
        )

    def criterion(self):
        return {
            "name": self.maybe(CRITERIA),
            "code": self.maybe(["R0", "B"]),
            "label": self.maybe(["B", ""]),
        }

    def locale(self):
        return {
            "lang": self.maybe(["fr", "en"]),
            "images": self.some(lambda: "a.jpg"),
            "criteria_filters": self.some(self.criterion, 5),
        }

    def unit(self):
        return {
            "id": self.maybe(NUMBERS),
            "bu": self.maybe(MARKETS),
            "active": self.maybe(STATES),
            "locales": self.some(self.locale, 2),
        }

    def sale(self):
        return {
            "id": self.maybe(
                NUMBERS + [self.randint(10, 14) + 100_000 * self.randint(0, 20)] * 8
            ),
            "provider_id": self.maybe([1, 1, 2, 3, self.randint(4, 60)]),
            "title": self.maybe(TITLES),
            "description": self.maybe(TITLES),
            "updated_at": self.edit_time(),
            "meta": self.or_null(
                {
                    "rank": self.or_null(self.choice(RANKS), 0.4),
                    "tag": self.maybe(["beach", "ski", "Ski", None]),
                }
            ),
            "bus": self.some(self.unit, 4),
            "tech_histo": self.some(
                lambda: {
                    "code": self.maybe([1, 1, 2, 3, 9]),
                    "label": self.maybe(["v"]),
                }
            ),
        }

    def drifted(self, sale):
        return sale | {
            name: value for name, value in self.sale().items() if self.random() < 0.15
        }

    def change(self, seq):
        action = self.or_null(self.choice(ACTIONS), 0.03)
        received_at = self.moment()
        lag = timedelta(
            minutes=self.choice([-1, 0, 10]), microseconds=self.choice([0, 1])
        )
        field_probability = self.choice(
            [0, 0.3] if action == "update" else [0, 1, 1, 1]
        )
        return {
            "seq": seq,
            "sent_at": self.or_null(received_at - lag),
            "received_at": received_at,
            "bulk_action": action,
            "_id": self.or_null(
                self.choice(["7", self.choice(IDS), f"s{self.randint(0, 60)}"]), 0.03
            ),
            **{
                name: value
                for name, value in self.sale().items()
                if self.random() < field_probability
            },
        }

    def answers(self, change):
        seq = change["seq"] + (self.random() < 0.05)
        for attempt in range(1, self.randint(1, 4)):
            ack_delay = timedelta(
                minutes=self.choice([0, 3, 10]), microseconds=self.choice([-1, 0, 0, 1])
            )
            status = self.maybe([200, 200, 400, 429, 499, 503])
            yield {
                "seq": seq,
                "attempt": attempt,
                "acked_at": change["received_at"] + ack_delay,
                "http_status": status,
            }

    def item(self):
        action = self.choice(ACTIONS[:7])
        doc_id = self.choice(
            [
                self.randint(0, 70),
                str(self.randint(0, 12)),
                "3",
                self.choice([None, 1.0, True]),
            ]
        )
        header = json.dumps({action: {"_id": doc_id, "other": 1}})
        body = self.choice(VALID_JSON_OBJECTS + VALID_JSON_OBJECTS[-12:] * 3)
        if action == "update":
            body = self.choice([f'{{"doc":{body}}}'] * 8 + ['{"doc":7}', "{}"])
        return [header] if action == "delete" else [header, body]

    def request(self, request_id):
        lines = [line for _ in range(self.randint(0, 8)) for line in self.item()]
        if self.random() < 0.3:
            malformed_lines = [
                "",
                " ",
                "\r",
                "{}",
                "{",
                "[]",
                '{"upsert":{}}',
                '{"index":7}',
                '{"index":{}}',
                '{"delete":{},"x":1}',
                '{"delete":{}} x',
                '{"delete":1,"delete":{}}',
            ]
            lines.insert(self.randint(0, len(lines)), self.choice(malformed_lines))
        index, doc_type = self.choice([*COLLECTIONS[:2], ("new", "memo")])
        line_ending = self.choice(["\n", "\r\n"])
        return {
            "request_id": request_id,
            "sent_at": datetime(2024, 7, self.randint(9, 13)),
            "_index": index,
            "_type": doc_type,
            "payload": self.or_null(
                line_ending.join(lines) + self.choice([line_ending, line_ending, ""]),
                0.03,
            ),
            "took_ms": self.or_null(len(lines) * 3 + self.randint(0, 9)),
        }

    def hit(self):
        body = self.sale()
        body["updated_at"] = (
            body["updated_at"] and f"{body['updated_at']:%Y-%m-%d %H:%M:%S}"
        )
        type_mismatches = [
            {"id": "7"},
            {"id": 1.0},
            {"id": 2**63},
            {"title": 7},
            {"bus": {}},
            {"bus": [7]},
            {"meta": []},
            {"updated_at": "2023-02-30 00:00:00"},
            {"updated_at": "2023-02-03"},
            {"tech_histo": [{"code": 2**31}]},
            {"bus": [{"locales": [{"images": [1]}]}]},
        ]
        overrides = (
            self.choice(type_mismatches)
            if self.random() < 0.3
            else {"Title": 7, "legacy": [1]}
        )
        hit = {
            "_id": self.maybe([*IDS, *map(str, range(100)), 7]),
            "_source": self.maybe([body | overrides] * 9 + [{}, []]),
        }
        return self.choice([hit] * 20 + [7, {}])

    def page(self, response_id):
        valid_json = json.dumps(
            {
                "hits": {
                    "total": self.maybe([3, 9, "99", 99.0]),
                    "hits": self.some(self.hit, 5),
                }
            }
        )
        return {
            "response_id": response_id,
            "scan_id": self.choice([1, self.randint(2, 40)]),
            "page_no": self.randint(0, 4),
            "fetched_at": self.moment(),
            "response": self.choice(
                [valid_json] * 12
                + [
                    None,
                    valid_json[:-2],
                    valid_json + "}",
                    '{"error":"expired"}',
                    '{"hits":{"hits":{}}}',
                ]
            ),
        }

    def whole_scan(self):
        for page_no, hits in enumerate(
            [[{"_id": "a"}, {"_id": "A"}, {"_id": "a"}], []]
        ):
            response = json.dumps({"hits": {"total": 2, "hits": hits}})
            yield {
                "response_id": 900 + page_no,
                "scan_id": 99,
                "page_no": page_no,
                "fetched_at": START,
                "response": response,
            }

    def price(self, price_id):
        return {
            "price_id": price_id,
            "sale_id": self.maybe(NUMBERS),
            "bu": self.maybe(MARKETS),
            "valid_from": self.edit_time(),
            "price_cents": self.maybe([-1, 0, price_id, price_id]),
            "currency": self.maybe(["EUR"]),
        }

    def moves(self):
        chain = [(n, n + 1) for n in range(1000, 1150)]
        cycle = [(2000 + n, 2000 + (n + 1) % 16) for n in range(16)]
        random_edges = [
            (self.maybe(range(60)), self.maybe(range(60))) for _ in range(90)
        ]
        edges = [
            *chain,
            *cycle,
            (1999, 2000),
            (3000, 3001),
            (3001, 3001),
            *random_edges,
        ]
        return [
            {"move_id": n, "old_id": old_id, "new_id": new_id, "moved_at": START}
            for n, (old_id, new_id) in enumerate(edges)
        ]

    def line(self):
        return {
            "l_orderkey": self.randint(2, 9),
            "l_linenumber": self.maybe([1, 2]),
            "l_partkey": self.maybe([1, 2]),
            "l_suppkey": self.maybe([1]),
            "l_linestatus": self.maybe(["F", "f"]),
        }

    def catalog(self):
        entries = [
            (
                "reviews",
                ["all", "all", None, "All"],
                '{"number_of_shards":3}',
                json.dumps({"review": MAPPING, "idle": {}, "odd": 7}),
            ),
            (
                "Reviews",
                ["all", ""],
                '{"number_of_shards":"3"}',
                '{"review":{"properties":{}}}',
            ),
            ("mixed bag/é%", ["all", "../x y+"], "{", '{"memo":'),
            ("vacant", None, None, None),
        ]
        return [
            dict(zip(("index_name", "aliases", "index_settings", "mappings"), entry))
            for entry in entries
        ]

    def plan(self):
        (from_index, from_type), (to_index, to_type) = self.choices(
            [*COLLECTIONS, *COLLECTIONS[:2], ("vacant", "x"), ("new", "x")], k=2
        )
        plan = {
            "from_host": "store.invalid",
            "from_index": from_index,
            "from_type": from_type,
            "to_index": to_index,
            "to_type": to_type,
            "bulk_action": self.choice(["index", "create", "update", "delete"]),
            "with_scroll": self.maybe([True, False]),
            "page_no": self.maybe([-1, 0, 1, 1, 500]),
            "page_size": self.maybe([0, 25, 25, 25]),
            "keep_empty": self.maybe([True, False]),
            "alias_name": self.maybe(["all", "All", "fresh", ""]),
            "mapping_patch": self.maybe(PATCHES),
        }
        if self.random() < 0.25:
            plan[self.choice(list(plan)[:6])] = self.choice([None, ""])
        return plan

    def plans(self):
        queries = [None] * 24 + [*map(json.dumps, QUERIES), '{"match":', ""]
        return [
            {"plan_id": n, **self.plan(), "search_query": query}
            for n, query in enumerate(queries)
        ]
