"""Reference parser for scanner exports, built on Python's ``csv`` module."""

import csv
import io
import re
from collections import defaultdict
from datetime import UTC, datetime

from stepfree.sources.tables import SCHEMAS
from tests.support.tables import load

COLUMNS = [column.split()[0] for column in SCHEMAS["violations"].split(",")]


def records(content: bytes) -> list[list[str]]:
    return list(
        filter(None, csv.reader(io.StringIO(content.decode("latin-1"), newline="")))
    )


def parse_field(column: str, field: str):
    if column in ("id", "web_url_id", "violation_count"):
        is_integer = (
            re.fullmatch("[+-]?[0-9]+", field.strip()) and abs(int(field)) < 2**63
        )
        return int(field) if is_integer else None
    if column != "scraped_at":
        return field or None
    try:
        return datetime.strptime(field.strip(), "%Y-%m-%dT%H:%M:%SZ").replace(
            tzinfo=UTC
        )
    except ValueError:
        return None


def expected_records(data_dir: str) -> list[tuple]:
    parsed = []
    for export in load(data_dir, "csv_exports"):
        header, *data_rows = records(export["content"]) or [[]]
        names = [name.strip().lower().replace(" ", "_") for name in header]
        for record in data_rows:
            if len(record) <= len(names):
                fields = dict(zip(names, record))
                parsed.append(
                    (
                        export["file_name"],
                        *[parse_field(c, fields.get(c, "")) for c in COLUMNS],
                    )
                )
    return parsed


def expected_totals(data_dir: str) -> list[tuple]:
    by_name = defaultdict(list)
    for file_name, *values in expected_records(data_dir):
        record = dict(zip(COLUMNS, values))
        by_name[record["violation_name"]].append(
            (file_name, record["violation_count"] or 0)
        )
    return [
        (name, len(group), len(dict(group)), sum(count for _, count in group))
        for name, group in by_name.items()
        if name is not None
    ]
