"""Small test tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed JSON, CSV and numbers.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

Record = dict[str, Any]

TIMESTAMP_UTC = pa.timestamp("us", tz="UTC")
TIMESTAMP_NTZ = pa.timestamp("us")
LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
MICROSECOND = timedelta(microseconds=1)
NAN, INF = float("nan"), float("inf")


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


TEXTS = [
    *(None, "", " ", "null", "a", "A", "a ", "é", "é", "\U0001f415", "020", "20"),
    *('say "hi", twice', "line\nbreak", "tab\tand\x1f\x7f", "back\\slash", " "),
]
TIMESTAMPS = [
    None,
    utc(1970, 1, 1) - MICROSECOND,
    utc(1582, 10, 10, 12),
    utc(2025, 3, 1) - MICROSECOND,
    utc(2025, 3, 1),
    utc(2025, 3, 9, 2, 30, 0, 120_000),
    utc(2025, 4, 1) - MICROSECOND,
    utc(2025, 4, 1),
    utc(2025, 5, 1),
    utc(2025, 6, 1),
    utc(2025, 6, 1) - MICROSECOND,
    utc(9999, 12, 31, 23, 59, 59, 999_999),
]
DATES = [
    None,
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1969, 12, 31),
    date(9999, 12, 31),
]
VALUES = {
    "tenant_id": (LONG, [None, 1, 1, 1, 2, 3, 4, 99]),
    "boolean_datum": (pa.bool_(), [None, True, True, False]),
    "date_datum": (pa.date32(), DATES),
    "decimal_datum": (
        pa.decimal128(38, 18),
        [None, Decimal(0), Decimal("-1e-18"), Decimal("9" * 20 + "." + "9" * 18)],
    ),
    "double_datum": (
        pa.float64(),
        [None, 0.0, -0.0, NAN, INF, -INF, 5e-324, 12345678.0, 0.1, 2.5],
    ),
    "integer_datum": (INT, [None, 0, 7, -(2**31), 2**31 - 1]),
    "long_datum": (LONG, [None, 2**53 + 1, 2**63 - 1, 2**63 - 1, -(2**63)]),
    "string_datum": (TEXT, [*TEXTS, "é" * 16_383, "é" * 16_383 + "x"]),
    "time_datum": (TEXT, [None, "00:00:00", "23:59:59"]),
    "timestamp_datum": (TIMESTAMP_UTC, TIMESTAMPS),
    "null_datum": (TEXT, [None]),
}
VALUE_TYPES = {name: data_type for name, (data_type, _) in VALUES.items()}
CHANGE_VALUE_COLUMNS = [
    "boolean_datum",
    "decimal_datum",
    "integer_datum",
    "string_datum",
]
BREED_COLUMNS = [
    "breed",
    "height_low_inches",
    "height_high_inches",
    "weight_low_lbs",
    "weight_high_lbs",
]
RAW_VALUES_BY_COLUMN = {
    "boolean_datum": ["true", "false", " true", "TRUE", "1", "true\n"],
    "date_datum": [
        *(
            "2024-02-29",
            "2025-02-29",
            "0000-01-01",
            "0001-01-01",
            "9999-12-31",
            "1582-10-10",
        ),
        *(
            "2025-3-04",
            " 2025-03-04 ",
            "2025-03-04\n",
            "+2025-03-04",
            "2025-13-01",
            "\t2025-03-04",
        ),
    ],
    "decimal_datum": [
        *(
            "+7",
            "-0.5",
            ".5",
            "5.",
            "1e3",
            "9" * 20 + "." + "9" * 18,
            "1" * 21,
            "0." + "1" * 19,
        ),
        "0" * 20 + ".5",
    ],
    "double_datum": [
        "-0",
        "1.5E7",
        "1e-99",
        "1e100",
        "NaN",
        "4.2d",
        "1" * 21,
        "0x1p3",
        "+3e+07",
    ],
    "integer_datum": [
        "2147483647",
        "2147483648",
        "-2147483648",
        "+12",
        "0" * 30,
        "١",
        "1.0",
    ],
    "long_datum": [
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "12L",
        "-",
    ],
    "string_datum": ["  padded  ", "NULL", "\tkept\t", " "],
    "time_datum": [
        "00:00:00",
        "23:59:59",
        "24:00:00",
        "12:60:00",
        "12:00:60",
        "1:02:03",
        "12:30",
    ],
    "timestamp_datum": [
        *(
            f"2025-03-04T10:11:12.123{zone}"
            for zone in ("Z", "z", "", "+18:00", "-18:01", "-00:00")
        ),
        *(
            "2025-03-04t10:11:12.123Z",
            "2025-03-04T10:11:12.12Z",
            "2025-03-04T24:00:00.000Z",
        ),
        *(
            "0001-01-01T00:00:00.000+05:30",
            "1969-12-31T23:59:59.999Z",
            "2025-02-30T00:00:00.000Z",
        ),
        "2025-03-04T10:11:12.123+05:60",
    ],
}
CSV_LINES = [
    *(
        "a,1,2,3,4",
        "a,1,2,3,4",
        ",,,,",
        '"","","","",""',
        " a , 1 ,2,3, ",
        "#tag,1,2,3,4",
    ),
    *(
        '"b, tall","1,5",2,3,4',
        '"c \\"Rex\\"",1,2,3,4',
        '"\\",\\"",1,2,3,"4"',
        "only",
        "a,1,2,3,4,",
    ),
    *(
        "",
        "   ",
        ",".join(BREED_COLUMNS),
        "a,1,2,3,4,5,6",
        "null,é,é,\U0001f415,020",
        '""',
        ",",
    ),
]
LOG_SOURCES = [
    '{"ts":1,"level":"info","service":"checkout","status":200,"tags":["a",1,null,"a"],"client":"h"}',
    '{"ts":"2025-03-04T10:11:12.000Z","Level":"error","status":"007","tags":"x","client":{"host":"h"}}',
    '{"ts":"2025-02-30T10:11:12.000Z","level":3,"status":1000,"tags":[],"client":{"host":5}}',
    '{"ts":"2025-03-04T10:11:12Z","status":"1234","tags":{"a":1},"client":["h"],"only_null":null}',
    '{"ts":1.0,"status":200.0,"size":1,"trace.id":"x","":true}',
    '{"ts":9223372036854775808,"status":-1,"size":1e3,"tags":[["a"]]}',
    '{"ts":-9223372036854775808,"status":"١","size":2,"service":""}',
    ' { "\\u006cevel" : "Error, error: checkout!" ,\n "status" : 0 } ',
    *(
        "{}",
        "[1]",
        '"text"',
        "null",
        "",
        '{"level":"cut',
        '{"level":"x"} trailing',
        "{'level':'x'}",
    ),
]
SEARCH_HIT = '{"_index":"applog-2025.01","_id":"log-1","_version":1,"_score":1.5}'
RESPONSE_BODIES = [
    f'{{"took":5,"timed_out":false,"hits":{{"total":2,"hits":[{SEARCH_HIT},{SEARCH_HIT}]}}}}',
    '{"took":1.0,"timed_out":true,"_shards":{"failed":2},"hits":{"total":{"value":0},"hits":[]}}',
    '{"took":"9","timed_out":"true","_shards":{"failed":"1"},"hits":{"hits":[null,1,"x",[],{}]}}',
    '{"took":9223372036854775807,"_shards":{"failed":0.5},"hits":{"total":1.0,"hits":[{"_id":7}]}}',
    '{"hits":{"total":"3","hits":[{"_index":"applog-2025.01","_id":"log-1","_version":0.0}]}}',
    '{"hits":{"hits":[{"_index":"gone","_id":"x","_score":2},{"_index":"gone","_score":"2"}]}}',
    '{"hits":{"hits":[{"_index":"applog-2025.01","_id":"log-2","_version":9,"_score":1e-3}]}}',
    '{"took":900,"timed_out":true,"hits":{"hits":{}}}',
    *(
        '{"Hits":{"hits":[1]}}',
        '{"hits":[{"hits":[1]}]}',
        '[{"hits":{"hits":[1]}}]',
        '{"error":{}}',
    ),
    *(
        '{"hits":{"hits":[1]}',
        '{"hits":{"hits":[1]}}]',
        '{"hits":{"hits":[1]}} {}',
        "<html>",
        "",
        None,
    ),
]
INVALID_STAGES = [
    {"type": "IndexExtract"},
    {
        "type": "IndexExtract",
        "name": 5,
        "input": ["a"],
        "outputView": None,
        "saveMode": "Append",
    },
    {
        "type": "IndexExtract",
        "name": "x",
        "input": "a",
        "outputView": "v",
        "persist": "true",
    },
    {
        "type": "IndexLoad",
        "name": "",
        "inputView": "v",
        "output": 1,
        "saveMode": "append",
        "x": None,
    },
    {
        "type": "IndexLoad",
        "Name": "x",
        "outputMode": 1,
        "description": {},
        "persist": True,
    },
    *(
        {"type": "IndexLoad", "name": "n", "numPartitions": n}
        for n in (2**31, -(2**31), 1.0, "4", True)
    ),
    *(
        {"type": "IndexLoad", "partitionBy": keys}
        for keys in ([], ["a"], ["a", None], [["a"]], "a")
    ),
    *(
        {"type": "SqlTransform", "junk": 1},
        {"type": "indexload"},
        {"type": 1},
        {},
        None,
        3,
        [],
    ),
]
SCHEDULED_STAGES = [
    {"type": "SqlTransform", "environments": ["test", 1], "outputView": "Rows"},
    {
        "type": "IndexLoad",
        "environments": ["test", "live", "live"],
        "inputView": "rows",
        "output": "x",
    },
    {
        "type": "IndexLoad",
        "environments": ["live"],
        "inputView": 1,
        "output": "x",
        "saveMode": "Append",
    },
    {
        "type": "IndexLoad",
        "environments": ["test"],
        "inputView": "late",
        "output": "y",
        "saveMode": "Ignore",
    },
    {"type": "IndexExtract", "environments": ["test"], "outputView": "late"},
]


def write_edge_case_tables(output_dir: Path, with_rows: bool = True) -> str:
    """Write all tables to ``output_dir`` as Parquet. If ``with_rows`` is false, write only the schemas."""
    for name, column_types, rows in _generate_tables(random.Random(7)):
        table = pa.Table.from_pylist(rows if with_rows else [], pa.schema(column_types))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_tables(
    rng: random.Random,
) -> Iterator[tuple[str, dict[str, pa.DataType], list[Record]]]:
    source = [{"doc_id": doc_id, **_random_record(rng)} for doc_id in range(120)]
    yield (
        "source_rows",
        {"doc_id": LONG, "tenant_id": LONG, "_index": TEXT, **VALUE_TYPES},
        [{**row, "_index": rng.choice([None, "v1", "V1"])} for row in source],
    )
    yield "index_rows", {
        "doc_id": LONG,
        **dict(sorted(VALUE_TYPES.items())),
    }, _make_drifted_mirror(source, rng)
    change_types = {
        "change_id": LONG,
        "doc_id": LONG,
        "tenant_id": LONG,
        "_index": TEXT,
    }
    change_types |= {
        "op_type": TEXT,
        "doc_version": LONG,
        "event_ts": TIMESTAMP_UTC,
        "arrived_ts": TIMESTAMP_UTC,
    }
    yield "doc_changes", change_types | {
        name: VALUE_TYPES[name] for name in CHANGE_VALUE_COLUMNS
    }, _make_change_records(rng)
    yield _make_table(
        "tenants",
        {
            "tenant_id": LONG,
            "tenant_name": TEXT,
            "plan_name": TEXT,
            "retention_days": INT,
        },
        [
            (1, "one", None, 30),
            (2, None, None, None),
            (3, "", "p", 2**31 - 1),
            (4, "one", "p", -5),
        ],
    )
    raw_columns = [
        [*raw_values, None, "", "null", " null ", "  "]
        for raw_values in RAW_VALUES_BY_COLUMN.values()
    ]
    valid_row = (
        "true",
        "2025-03-04",
        "1.5",
        "2",
        "3",
        "4",
        "x",
        "10:11:12",
        "2025-03-04T10:11:12.000Z",
    )
    yield _make_table(
        "string_rows",
        {"row_id": LONG, **dict.fromkeys(RAW_VALUES_BY_COLUMN, TEXT)},
        [
            (row_id, *row)
            for row_id, row in enumerate([valid_row, *zip_longest(*raw_columns)])
        ],
    )
    yield _make_threads_table(rng)
    yield _make_ticks_table(rng)
    breeds = [[rng.choice(TEXTS) for _ in BREED_COLUMNS] for _ in range(60)]
    sparse_rows = [
        ["a", None, None, None, None],
        [None, "a", None, None, None],
        [None] * 5,
    ]
    yield _make_table(
        "breeds",
        dict.fromkeys(BREED_COLUMNS, TEXT),
        [*breeds, *breeds[:9], *sparse_rows, *sparse_rows],
    )
    header = ",".join(["Breed", *BREED_COLUMNS[1:]])
    files = {
        1: [header, *CSV_LINES],
        2: ["", "  ", header, "z,1,2"],
        3: [header],
        4: [""],
    }
    lines = [
        (file_id, 3 * n + 1, text)
        for file_id, texts in files.items()
        for n, text in enumerate(texts)
    ]
    yield _make_table(
        "breed_lines", {"file_id": LONG, "line_no": INT, "line_text": TEXT}, lines[::-1]
    )
    yield _make_index_dump_table()
    yield _make_table(
        "search_responses",
        {
            "response_id": LONG,
            "index_name": TEXT,
            "requested_ts": TIMESTAMP_UTC,
            "body": TEXT,
        },
        [
            (n, [None, "a", "A"][n % 3], TIMESTAMPS[3 + n % 2], body)
            for n, body in enumerate(RESPONSE_BODIES * 2)
        ],
    )
    yield _make_table(
        "job_files",
        {"job_id": LONG, "definition": TEXT},
        list(enumerate(_make_job_definitions())),
    )
    yield from _generate_order_tables()


def _make_table(name: str, column_types: dict[str, pa.DataType], rows: list) -> tuple:
    return (
        name,
        column_types,
        [dict(zip(column_types, row, strict=True)) for row in rows],
    )


def _random_record(rng: random.Random) -> Record:
    return {name: rng.choice(choices) for name, (_, choices) in VALUES.items()}


def _make_drifted_mirror(source: list[Record], rng: random.Random) -> list[Record]:
    """Copy ``source`` with missing, extra and duplicate rows, single-column changes and near-equal values."""
    mirror = [*source[10:100], *source[10:15], *[source[20]] * 40]
    for row in source[90:]:
        column = rng.choice(list(VALUES))
        mirror.append({**row, column: rng.choice(VALUES[column][1])})
    for row in source[30:90]:
        if row["double_datum"] == 0:
            mirror.append({**row, "double_datum": -row["double_datum"]})
        elif (timestamp := row["timestamp_datum"]) and timestamp.microsecond % 1000:
            mirror.append({**row, "timestamp_datum": timestamp - 999 * MICROSECOND})
    unmatched_rows = [
        {"doc_id": doc_id, **_random_record(rng)}
        for doc_id in (None, None, 500, 500, 501)
    ]
    return [*mirror, *unmatched_rows, {}, {}]


def _make_change_records(rng: random.Random) -> list[Record]:
    changes = []
    for change_id in range(400):
        arrived_ts = rng.choice(TIMESTAMPS[3:-1])
        delay = rng.choice(
            [
                None,
                timedelta(hours=1),
                timedelta(hours=1) + MICROSECOND,
                -timedelta(days=40),
            ]
        )
        changes.append(
            {
                **_random_record(rng),
                "change_id": change_id,
                "doc_id": rng.choice(
                    [5, rng.randrange(70, 150), rng.randrange(70, 150)]
                ),
                "op_type": rng.choice(
                    ["index", "update", "update", "delete", "noop", "DELETE"]
                ),
                "doc_version": rng.randrange(-1, 4),
                "event_ts": None if delay is None else arrived_ts - delay,
                "arrived_ts": arrived_ts,
                "string_datum": rng.choice([None, *TEXTS]),
            }
        )
    changes[0] |= {"event_ts": TIMESTAMPS[1], "arrived_ts": TIMESTAMPS[1]}
    return [*changes, *changes[::7], *[changes[3]] * 50]


def _make_threads_table(rng: random.Random) -> tuple:
    """Build a hierarchy with a deep chain, a wide fan-out, an orphan, a self-loop and a cycle with descendants."""
    parents = {0: None, **{node: node - 1 for node in range(1, 18)}}
    parents |= {node: 0 for node in range(20, 30)}
    parents |= {
        30: 999,
        31: 30,
        32: 32,
        33: 34,
        34: 35,
        35: 33,
        36: 35,
        37: 36,
        38: None,
    }
    visit_type = pa.struct(
        {"visit_ts": TIMESTAMP_UTC, "channel": TEXT, "dwell_seconds": INT}
    )
    column_types = {"node_id": LONG, "parent_id": LONG, "_index": TEXT, "_id": TEXT}
    column_types |= {
        "origin": pa.struct(
            {"_index": TEXT, "seen_ts": TIMESTAMP_UTC, "local_ts": TIMESTAMP_NTZ}
        )
    }
    column_types |= {
        "review_dates": pa.list_(pa.date32()),
        "visits": pa.list_(visit_type),
    }
    rows = []
    for node, parent in parents.items():
        timestamp = rng.choice(TIMESTAMPS[1:])
        text = rng.choice(TEXTS)
        origin = {
            "_index": text,
            "seen_ts": timestamp,
            "local_ts": timestamp.replace(tzinfo=None),
        }
        visit = {"visit_ts": timestamp, "channel": text, "dwell_seconds": node}
        origin_choices = [None, {}, origin, origin]
        visit_choices = [None, [], [visit, None, {}, visit]]
        nested_values = (
            rng.choice(origin_choices),
            rng.choice([None, [], DATES]),
            rng.choice(visit_choices),
        )
        rows.append(
            (node, parent, rng.choice(TEXTS), rng.choice(TEXTS), *nested_values)
        )
    return _make_table("nested_docs", column_types, rows)


def _make_ticks_table(rng: random.Random) -> tuple:
    runs = {
        1: range(200),
        2: [
            value
            for value in range(3, 400)
            if value not in (63, 64, 127) and not 190 < value < 330
        ],
        3: [-5, 0, 2**21 - 1, 2**21, 2**21 + 2, 2**42, 2**62, 2**63 - 1],
        4: [-1],
    }
    ticks = [
        (run_id, rng.choice(TIMESTAMPS[1:]), value)
        for run_id, values in runs.items()
        for value in values
    ]
    ticks += ticks[::9]
    rng.shuffle(ticks)
    return _make_table(
        "rate_ticks",
        {"run_id": LONG, "tick_ts": TIMESTAMP_UTC, "tick_value": LONG},
        ticks,
    )


def _make_index_dump_table() -> tuple:
    logs = [
        (f"log-{n}", f"applog-2025.0{1 + n // 4}", 2, text)
        for n, text in enumerate(LOG_SOURCES)
    ]
    products = [
        ("sku-1", "catalog-v1", 2, '{"title":"dry kibble","category":"feed"}'),
        ("sku-1", "catalog-v2", 1, '{"title":"dry kibble","category":"toys"}'),
        ("sku-2", "catalog-v1", 3, '{"title":"rubber ball","category":"toys"}'),
        ("sku-2", "catalog-v2", 3, '{"title":7,"category":null}'),
        ("SKU-2", "catalog-é", 1, "not json"),
        ("sku-3", "catalog-v1", 1, '{"title":"wet kibble","category":5}'),
        ("sku-4", "catalog", 9, '{"title":"not a generation"}'),
        ("log-1", "applog_x", 1, '{"level":"not a month"}'),
    ]
    column_types = {"_id": TEXT, "_index": TEXT, "_version": LONG, "_source": TEXT}
    return _make_table(
        "index_docs", column_types, [*logs, *products, *logs[:3], *products[:2]]
    )


def _make_job_definitions() -> list[str]:
    def make_job(inputs: list, outputs: list) -> str:
        extracts = [
            {"type": "IndexExtract", "name": "r", "input": index, "outputView": "v"}
            for index in inputs
        ]
        loads = [
            {"type": "IndexLoad", "name": "w", "inputView": "v", "output": index}
            for index in outputs
        ]
        return json.dumps({"stages": [*loads, *extracts]})

    chain = [make_job([f"step-{n}"], [f"step-{n + 1}"]) for n in range(9)]
    branching = [
        make_job(["step-9", "a", "a"], ["step-2", "b", "a"]),
        make_job(["step-0"], ["step-4", 7, "B"]),
    ]
    malformed = [
        "",
        "[]",
        "{}",
        '{"stages":{}}',
        '{"stages":[',
        '{"stages":[]} x',
        "null",
    ]
    invalid = json.dumps({"stages": INVALID_STAGES})
    scheduled = [json.dumps({"stages": SCHEDULED_STAGES[start:]}) for start in range(4)]
    return [
        *chain,
        chain[0],
        *branching,
        make_job(["c"], []),
        *malformed,
        '{"stages":[]}',
        invalid,
        *scheduled,
    ]


def _generate_order_tables() -> Iterator[tuple]:
    noon = datetime(1969, 7, 20, 12)
    yield _make_table(
        "customer", {"c_custkey": LONG, "c_name": TEXT}, [(1, "Ada"), (2, None)]
    )
    yield _make_table(
        "orders",
        {"o_orderkey": LONG, "o_custkey": LONG, "o_orderdate": TIMESTAMP_NTZ},
        [(1, 1, noon - MICROSECOND), (2, None, None), (3, 9, noon), (4, 2, noon)],
    )
    yield _make_table(
        "lineitem",
        {
            "l_orderkey": LONG,
            "l_linenumber": INT,
            "l_partkey": LONG,
            "l_shipdate": TIMESTAMP_NTZ,
        },
        [
            (1, 2, 5, noon),
            (1, 2, 5, noon),
            (1, 2, 5, None),
            (1, 1, 9, noon),
            (1, None, None, None),
        ]
        + [(2, None, None, None), (8, 1, 1, noon)],
    )
