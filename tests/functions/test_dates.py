"""Tests for date parsing."""

import re
from datetime import date, datetime
from random import Random

from rxfield.functions.dates import export_date, hand_typed_date, is_ambiguous_date
from tests.support import create_df


def evaluate_on_texts(spark, function, texts) -> dict:
    df = create_df(spark, [(text,) for text in texts], "text STRING")
    return dict(df.select("text", function("text")).collect())


def parse_date_strictly(text: str) -> date | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}", text, re.ASCII):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d" if "-" in text else "%m/%d/%Y").date()
    except ValueError:
        return None


def test_export_date_matches_strict_parser(spark):
    # Fuzz valid dates by replacing, inserting or deleting up to two characters.
    rng, texts = Random(0), set()
    for _ in range(20_000):
        text = rng.choice(
            ["2024-02-29", "02/29/2024", "1900-02-28", "0001-12-31", "10/31/1000"]
        )
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(text) + 1)
            char = rng.choice([*"0123456789-/ T+\n\t٣", ""])
            text = text[:index] + char + text[index + rng.randrange(2) :]
        texts.add(text)
    assert evaluate_on_texts(spark, export_date, texts) == {
        text: parse_date_strictly(text) for text in texts
    }


def test_hand_typed_date_parses_supported_formats(spark):
    valid_dates = [
        "2025-03-05",
        "  2025-3-5 ",
        "2025-03-05 23:59:59",
        "2025-3-5T00:00:00",
        "2025/03/5",
        "20250305",
        "03/05/2025",
        "3/5/2025",
        "5 Mar 2025",
        "05 mAR 2025",
        "MAR 5, 2025",
    ]
    assert evaluate_on_texts(spark, hand_typed_date, valid_dates) == dict.fromkeys(
        valid_dates, date(2025, 3, 5)
    )


def test_hand_typed_date_returns_null_for_invalid_input(spark):
    # Synthetic data entry errors.
    invalid_dates = [
        "2025-03-05 24:00:00",
        "2025-03-05 9:00:00",
        "2025/03/05 10:00:00",
        "\t2025-03-05",
        "2025-02-29",
        "20251301",
        "13/13/2025",
        "3/5/25",
        "5 March 2025",
        "31 Apr 2025",
        "Mar 5 2025",
        "",
        None,
    ]
    assert evaluate_on_texts(spark, hand_typed_date, invalid_dates) == dict.fromkeys(
        invalid_dates
    )


def test_parses_day_first_only_when_month_first_is_invalid(spark):
    texts = ["03/04/2025", "15/04/2025", "04/15/2025", "04/04/2025"]
    expected = [
        date(2025, 3, 4),
        date(2025, 4, 15),
        date(2025, 4, 15),
        date(2025, 4, 4),
    ]
    assert evaluate_on_texts(spark, hand_typed_date, texts) == dict(
        zip(texts, expected, strict=True)
    )
    ambiguous = evaluate_on_texts(spark, is_ambiguous_date, [*texts, None])
    assert ambiguous == {text: text == "03/04/2025" for text in [*texts, None]}
