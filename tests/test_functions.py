import csv
import io
import random
import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType

from martwright.functions.csv_cells import parse_cell, header_names, split_cells
from martwright.functions.dates import epoch_micros, hour_start, iso_date
from martwright.functions.money import euro_label
from martwright.functions.text import SPACES, WHITE_SPACE, normal_email, trim_spaces
from martwright.schemas import PRICE
from martwright.sources.tables import literal_table


def assert_maps(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    df = literal_table(spark, [[value] for value in cases], f"given {input_type}")
    assert dict(df.select("given", column_fn(col("given"))).collect()) == cases


def test_whitespace_constants_match_unicode():
    characters = list(map(chr, range(sys.maxunicode + 1)))
    assert set(SPACES) == {c for c in characters if unicodedata.category(c) == "Zs"}
    assert set(WHITE_SPACE) == {c for c in characters if c.isspace()}


def test_trim_spaces_strips_unicode_spaces_but_not_tabs(spark):
    assert_maps(
        spark,
        trim_spaces,
        {"\u00a0 a  b\u3000": "a  b", "\ta\n ": "\ta\n", "  ": "", "": "", None: None},
    )


def test_emails_are_lowercased_per_character(spark):
    assert_maps(
        spark,
        normal_email,
        {
            " É@X.test ": "é@x.test",
            "ΟΔΟΣ@x.test": "οδοσ@x.test",
            "İ@x.test": "i@x.test",
        },
    )


def test_iso_date_parses_only_valid_dates(spark):
    invalid_dates = [
        "2025-02-29",
        "0000-01-01",
        "01/15/2024",
        "2025-1-5",
        " 2025-01-05",
        "2025",
        "nan",
        "",
        None,
    ]
    valid_dates = {
        "2024-02-29": date(2024, 2, 29),
        "2025-12-31T23:59": date(2025, 12, 31),
        "0001-01-01x": date.min,
    }
    assert_maps(spark, iso_date, {**valid_dates, **dict.fromkeys(invalid_dates)})


def test_timestamp_in_session_dst_gap_is_not_shifted(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    assert_maps(
        spark, hour_start, {dst_gap_timestamp: datetime(2025, 3, 9, 2)}, "timestamp_ntz"
    )
    assert_maps(
        spark, epoch_micros, {dst_gap_timestamp: 1_741_487_400_000_001}, "timestamp_ntz"
    )


def test_euro_labels(spark):
    labels = {
        Decimal("-1234.50"): "-1,234.50 €",
        0: "0.00 €",
        Decimal("90071992547409.93"): "90,071,992,547,409.93 €",
    }
    assert_maps(spark, euro_label, labels, "decimal(38,2)")


def test_split_cells_round_trips_with_python_csv_writer(spark):
    rng, cases = random.Random(1), {}
    for _ in range(300):
        cells = [
            "".join(rng.choices('a ,"\\é😀', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(cells)
        cases[buffer.getvalue().removesuffix("\r\n")] = cells
    assert_maps(spark, split_cells, cases)


def test_split_cells_returns_null_for_malformed_quoting(spark):
    # These malformed lines are synthetic test data.
    assert_maps(
        spark,
        split_cells,
        dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"', '1,"a""', None]),
    )


def test_header_names_are_stripped_and_lowercased(spark):
    assert_maps(
        spark,
        header_names,
        {'\ufeff" Order_ID ",Status\t': ["order_id", "status"], "": [], '"a': []},
    )


def test_malformed_and_overflowing_numbers_parse_to_null(spark):
    int_cases = {
        " -7.0 ": -7,
        "007": 7,
        **dict.fromkeys(["7.7", "7.00", "+7", "1e3", "2147483648", "NA"]),
    }
    assert_maps(spark, lambda cell: parse_cell(cell, IntegerType()), int_cases)
    price_cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        **dict.fromkeys(["99999999.995", "1,5", ".5"]),
    }
    assert_maps(spark, lambda cell: parse_cell(cell, PRICE), price_cases)
