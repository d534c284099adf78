"""Test CSV and JSON parsing against Python's parsers, using synthetic malformed records."""

import csv
import json
from io import StringIO
from random import Random

import pytest
from pyspark.sql import functions as F

from orderlens.functions.records import parse_csv_fields, parse_json_fields
from tests.support import make_df, collect_sorted_rows


def parse_csv_lines(spark, lines):
    df = make_df(spark, "line string", [(line,) for line in lines])
    return dict(df.select("line", parse_csv_fields(F.col("line"))).collect())


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trip(spark, quoting):
    rng, fields_by_line = Random(0), {}
    for max_length in [*range(6)] * 100 + [50_000]:
        lengths = [rng.randint(0, max_length) for _ in range(3)]
        fields = ["".join(rng.choices('a", \né\\', k=length)) for length in lengths]
        buffer = StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        fields_by_line[buffer.getvalue().removesuffix("\r\n")] = fields
    assert parse_csv_lines(spark, fields_by_line) == fields_by_line


def test_invalid_csv_quoting_returns_null(spark):
    lines = [
        '"open,b',
        'in"side,b',
        '"closed"early,b',
        ' "padded",b',
        "bare\nbreak",
        '"""',
        None,
    ]
    assert parse_csv_lines(spark, lines) == dict.fromkeys(lines)


def parse_expected_payload(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return False, None, None
    page = payload.get("page")
    dwell = payload.get("dwell")
    is_bigint = type(dwell) is int and -(2**63) <= dwell < 2**63
    return True, page if isinstance(page, str) else None, dwell if is_bigint else None


def test_json_parsing_matches_python(spark):
    flat_json = '{"page":"/a","x":"page","dwell":120}'
    nested_json = '{"n": {"page": "in"}, "page": "\\u00e9"}'
    texts = {
        original[:n] + inserted + original[n + num_deleted :]
        for original in (flat_json, nested_json)
        for n in range(len(original) + 1)
        for inserted in ("", '"', ",", "}", "0", "-", "\t", "'", "\\")
        for num_deleted in (0, 1)
    }
    texts |= {
        f'{{"dwell":{n}}}'
        for n in (2**63 - 1, 2**63, -(2**63), 1.0, "1e2", "NaN", "true")
    }
    texts |= {
        "",
        "{}",
        "null",
        f"[{flat_json}]",
        f"{flat_json},{flat_json}",
        f"{flat_json}]}}",
        f" {flat_json}\n",
    }
    texts |= {
        '{"page":{"a":1,"a":2},"dwell":3}',
        '{}],"items":[{"page":"a"}',
        '{},{"end":true}',
    }
    texts.add(
        json.dumps({f"k{n}": n for n in range(20_000)} | {"dwell": 1}, separators=",:")
    )
    df = make_df(spark, "text string", [(text,) for text in texts])
    parsed_df = parse_json_fields(
        df, "text", {"page": "string", "dwell": "bigint"}, "valid"
    )
    actual = {text: tuple(fields) for text, *fields in collect_sorted_rows(parsed_df)}
    assert actual == {text: parse_expected_payload(text) for text in texts}
