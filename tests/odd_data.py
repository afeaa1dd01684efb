"""Small synthetic source tables for edge-case tests, far dirtier than real data.

Values are sampled from short lists to produce many ties, duplicate keys and duplicate rows. The
data is also skewed: one campaign and one ad each account for about a third of the rows.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import rows

_VALUES = {
    "xyz_campaign_id": [10, 10, 10, 10, 11, 12, 13, 14, -3, 2**62 + 1, None],
    "age": [
        "30-34",
        "30-34",
        " 30-34\n",
        "18-24",
        "18-24",
        "45",
        "30 - 34",
        "NaN",
        None,
    ],
    "gender": ["m", "M", "f", "F", "\xa0F", "m\t", "o", "\xc9", "", None],
    "interest": [1, 2, 2, 9, 10, 11, -4, None],
    "impressions": [0, 3, 800, 800, 1500, 20_000, 20_000, 5_000_000_000, None],
    "clicks": [0, 0, 1, 1, 3, 3, 7, 40, None],
    "spent": [0.0, -0.0, 0.1, 0.1, 1.005, 2.5, 2.5, 19.99, 640.0, float("nan"), None],
    "total_conversion": [0, 0, 1, 2, 9, 30, None],
    "approved_conversion": [0, 0, 0, 1, 4, 12, None],
}
_UNPARSEABLE_AGES = ["65+", "40-", "30d-34", "", "  "]
_MEASURES = [
    "impressions",
    "clicks",
    "spent",
    "total_conversion",
    "approved_conversion",
]

_PLAIN_HEADER = ",".join(rows.EXPORT_SCHEMA.names)
_CSV_FILES = {
    _PLAIN_HEADER: [
        '1,10,100,30-34,M,7,1000,10,12.5,2,1,"Spring, ""new"" \\"',
        "2,10,100, 45 ,\tF,7.0, 1e3 ,+1,.5,2.,NA,null",
        "3,10,101,NA,f",
        "",
        " \t",
        ",NA,,null",
        "4,10,100,30-34,M,7,1000,-1,12.5,2,1,refund",
    ],
    '\N{BOM}"Spent"," AD ID ",Gender,xyz campaign id,"Note, free.text",FB_Campaign_ID': [
        '"1.5","9007199254740993","M","11","x","102"',
        ",,,,only a note",
        '"-0.01",6,m,11,,102',
    ],
    "ad_id,age, Age": ["7,30-34,30-34", "oops"],
    "ad_id,clicks,spent,ad_name": [
        "8,1,1.5,fine",
        '9,1,1.5,"never closed',
        "10,1,1.5,name,",
        '7d,"1,204",1.5',
        "11,2.5,$3.50",
        "12,1,NAN",
        "9223372036854775808",
    ],
    "clicks": [],
}


def make_edge_case_inputs() -> dict[str, pa.Table]:
    """Build every input table except the declared rules, keyed by table name."""
    rng = random.Random(7)
    prior = _make_logs(rng, 200)
    latest = prior[:150] + _make_logs(rng, 350, ads=260)
    for age in _UNPARSEABLE_AGES:
        latest.append(_make_log(rng, 260) | {"age": age})
    staged = [
        row | {"interest": rng.choice(["1", "2.0", "NA", None])}
        for row in _make_logs(rng, 250)
    ]
    return {
        "ad_logs": pa.Table.from_pylist(latest, rows.EXPORT_SCHEMA),
        "ad_logs_prior": pa.Table.from_pylist(prior, rows.EXPORT_SCHEMA),
        "ad_staging": pa.Table.from_pylist(staged + staged[:20], rows.STAGING_SCHEMA),
        "ad_reports": pa.Table.from_pylist(_make_feed(rng, 300), rows.FEED_SCHEMA),
        **make_csv_tables(_CSV_FILES),
    }


def make_csv_tables(lines_by_header: dict[str, list[str]]) -> dict[str, pa.Table]:
    """Build the CSV export landing tables, one file per header. File and line IDs start at 1."""
    lines = [
        (file_id, line)
        for file_id, body in enumerate(lines_by_header.values(), start=1)
        for line in body
    ]
    return {
        "export_files": pa.Table.from_pylist(
            [
                {"file_id": file_id, "file_name": f"{file_id}.csv", "header": header}
                for file_id, header in enumerate(lines_by_header, start=1)
            ]
        ),
        "export_lines": pa.Table.from_pylist(
            [
                {"line_id": line_id, "file_id": file_id, "line": line}
                for line_id, (file_id, line) in enumerate(lines, start=1)
            ]
        ),
    }


def write_source(source_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to the source directory as Parquet and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, source_dir / f"{name}.parquet")
    return str(source_dir)


def _make_log(rng: random.Random, ads: int) -> dict:
    row = {name: rng.choice(choices) for name, choices in _VALUES.items()}
    row["ad_id"] = rng.choices([5, None, rng.randrange(ads)], [6, 1, 13])[0]
    row["fb_campaign_id"] = rng.choices([None, rng.randrange(100, 400)], [1, 9])[0]
    row["ad_name"] = rng.choice([None, "", "plain", 'a,"b"\\ \N{ROCKET}'])
    for name in rng.sample(_MEASURES, rng.choices([0, 1, 2], [30, 2, 1])[0]):
        row[name] = -2
    return row


def _make_logs(rng: random.Random, count: int, ads: int = 130) -> list[dict]:
    logs = [_make_log(rng, ads) for _ in range(count)]
    return [{}, {"spent": float("nan")}, {"ad_name": "only a name"}, *logs, *logs[:15]]


def _make_feed(rng: random.Random, count: int) -> list[dict]:
    records = []
    for record_id in rng.sample(range(10_000), count):
        day = rng.choice([12, 14, 15, 16, 17, 18, 22, 23, 30])
        delay = timedelta(
            rng.choice([1, 1, 1, 2, 7, 8, 19]), hours=rng.choice([0, 0, 23.99])
        )
        delivery = {
            "record_id": record_id,
            "delivered_at": datetime(2025, 3, day, tzinfo=UTC) + delay,
            "report_date": date(2025, 3, day) if rng.random() < 0.95 else None,
        }
        records.append(delivery | (_make_log(rng, 25) if rng.random() < 0.97 else {}))
    records += rng.choices(records, k=40)
    rng.shuffle(records)
    return records
