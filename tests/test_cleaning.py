"""Test cleaning rules against Python reference implementations, using synthetic malformed input."""

import re
import shutil
import string
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from orderlens.functions.cleaning import (
    title_case,
    tolerant_count,
    tolerant_number,
    try_parse_timestamp,
)
from orderlens.models.shop import Shop
from orderlens.models.views import DIM_DATE, STG_CUSTOMERS, STG_ORDERS
from orderlens.plans.models import build_models, dim_date, fct_daily_sales
from orderlens.sources.schemas import to_ddl
from tests.support import (
    assert_same_rows,
    expected,
    make_df,
    collect_sorted_rows,
    temporary_settings,
)


def apply_cleaning_expression(spark, expression, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(collect_sorted_rows(df.selectExpr("text", expression)))


def generate_random_strings(alphabet, count=4000, max_length=8):
    rng = Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def make_string_df(spark, view, *rows):
    return make_df(spark, to_ddl(dict.fromkeys(view.columns, "string")), rows)


def parse_decimal(text, precision, scale):
    text = text.strip(string.whitespace)
    if not set(text) <= set("0123456789+-.eE"):
        return None
    try:
        return Decimal(text).quantize(
            Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(precision)
        )
    except InvalidOperation:
        return None


def parse_timestamp(text):
    text = text.strip(string.whitespace)
    if re.fullmatch("[0-9]{1,10}", text):
        return datetime(1970, 1, 1) + timedelta(seconds=int(text))
    format_mask = re.sub("[0-9]", "0", text).replace("T", " ")
    if format_mask not in [
        "0000-00-00 00:00:00.000000"[:length] for length in (10, 19, *range(21, 27))
    ]:
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("rule", "digits", "scale"), [(tolerant_number, 10, 2), (tolerant_count, 38, 0)]
)
def test_number_parsing_matches_python(spark, rule, digits, scale):
    edge_cases = [
        "-2.5",
        "0.005",
        "99999999.995",
        "9" * 38,
        "9" * 39,
        "0" * 50 + "1",
        "0." + "3" * 60,
    ]
    edge_cases += [
        "0e999",
        "1e-999999999",
        "1e999999999",
        "٣",
        "１",
        "1\x00",
        "1\xa0",
        "1d",
        "NaN",
        "0x1",
    ]
    texts = edge_cases + generate_random_strings("0015999..+-eE \t\n,")
    actual = apply_cleaning_expression(
        spark, rule("text", f"decimal({digits},{scale})"), texts
    )
    assert actual == {text: parse_decimal(text, digits, scale) for text in texts}


def test_timestamp_parsing_matches_python(spark):
    valid = "2024-02-29 23:59:59.123456"
    mutations = [
        valid[:n] + char + valid[n + 1 :] for n in range(26) for char in "069T Z-"
    ]
    mutations += [text[:19] for text in mutations]
    edge_cases = [
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2024-03-10 02:30:00",
        "9" * 10,
        "9" * 11,
    ]
    edge_cases += [
        f"{valid}7",
        f"{valid}Z",
        f"\t{valid}\n",
        "2024-1-1",
        "now",
        "epoch",
        " 86400 ",
        "-1",
    ]
    texts = mutations + edge_cases + [valid[:n] for n in range(27)]
    assert apply_cleaning_expression(spark, try_parse_timestamp("text"), texts) == {
        text: parse_timestamp(text) for text in texts
    }


def test_title_case_splits_on_punctuation_except_apostrophe_backtick_and_equals(spark):
    delimiters = re.escape(
        "".join(set(string.whitespace + string.punctuation) - set("'`="))
    )
    word_pattern = re.compile(f"[^{delimiters}]+")
    texts = generate_random_strings("aBéЮ3 -'\t") + [
        f"ab{char}CD" for char in string.printable + "\xa0–"
    ]
    expected_values = {
        text: word_pattern.sub(lambda match: match[0].capitalize(), text)
        for text in texts
    }
    assert (
        apply_cleaning_expression(spark, title_case("text"), texts) == expected_values
    )


def test_customer_staging_trims_spaces_but_not_tabs(spark):
    raw_row = ("7", " mary-JANE ", "  ", " A@Shop.Test ", " ", "\t", " arden ", "never")
    staged_df = STG_CUSTOMERS(make_string_df(spark, STG_CUSTOMERS, raw_row))
    assert collect_sorted_rows(staged_df) == [
        (7, "Mary-Jane", "", "a@shop.test", None, "\t", "arden", None)
    ]


def test_order_staging_is_idempotent(spark, messy_dir):
    staged_df = Shop(spark, messy_dir).model("stg_orders")
    assert_same_rows(STG_ORDERS(staged_df), staged_df)


def test_dim_date_casts_string_columns(spark, tmp_path):
    raw_df = make_string_df(
        spark, DIM_DATE, ("2.7", "2024-03-02", "2024", "3", None, "Saturday", "true")
    )
    raw_df.write.parquet(str(tmp_path / "raw_date_dim.parquet"))
    dim_date_df = dim_date(spark, str(tmp_path))
    assert collect_sorted_rows(dim_date_df) == [
        (3, date(2024, 3, 2), 2024, 3, None, "Saturday", True)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("column", ["date_id", "calendar_date", "year", "is_weekend"])
def test_dim_date_raises_on_invalid_cast(spark, column, ansi):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match=f"{column} is not a valid"):
            DIM_DATE(make_string_df(spark, DIM_DATE, {column: "maybe"})).collect()


@pytest.mark.parametrize(
    "text", ["2024-03-01 junk", "2024", "45352", "2024-02-30", "2024-3-1"]
)
def test_dim_date_raises_on_malformed_date(spark, text):
    with pytest.raises(PySparkException, match="calendar_date is not a valid"):
        DIM_DATE(make_string_df(spark, DIM_DATE, {"calendar_date": text})).collect()


@pytest.mark.parametrize("job", [fct_daily_sales, build_models])
def test_mart_builds_from_all_string_date_dimension(spark, tidy_dir, tmp_path, job):
    path = shutil.copytree(tidy_dir, tmp_path / "shop") / "raw_date_dim.parquet"
    typed_table = pq.read_table(path)
    pq.write_table(
        typed_table.cast(
            pa.schema(dict.fromkeys(typed_table.column_names, pa.string()))
        ),
        path,
    )
    assert_same_rows(job(spark, str(path.parent)), expected(job.__name__, tidy_dir))
