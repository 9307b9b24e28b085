"""Tests for page text extraction, labels and other derived fields. Malformed HTML is synthetic."""

import re
import time
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from jobgauge.functions import fields, text
from jobgauge.functions.kernels.markup import TAG_PATTERN, strip_html


def evaluate(spark, function, cases: dict) -> dict:
    input_df = spark.createDataFrame(
        pa.table({"value": pa.array(list(cases), pa.string())})
    )
    return dict(input_df.select("value", function(col("value"))).collect())


CASES = {
    text.html_text: {
        "<p>Use <b>SQL</b></p>\n<p>daily</p>": "Use SQL daily",
        "Py<SCRIPT type='x'>a\nb</script>thon": "Python",
        "Py<b>thon</b>": "Py thon",
        "<style>p{}</style><nav>Home</nav>R&amp;D": "Home R&amp;D",
        "<script>var t='</p>';</script>ok": "ok",
        "<script>never closed": "never closed",
        "<script>x</style>y": "x y",
        "pay < 5 and age > 3": "pay 3",
        "<!-- a > b -->c": "b -->c",
        " a\xa0\t b ": "a b",
        "a<>b": "a<>b",
        "": "",
        None: None,
    },
    text.words: {"Data_1, R²/É  x": ["data_1", "r²", "é", "x"], " – ": [], None: []},
    text.tidy: {
        " Ash,\xa0 NORTH\t": "ash, north",
        "Höhe 🚀": "höhe 🚀",
        "\n": None,
        None: None,
    },
    fields.role_label: {
        "entry level data analyst": "Data Analyst",
        "junior business analyst": "Business Analyst",
        "data analyst intern": "Data Analyst Intern",
        "JUNIOR bi/etl co-op": "Bi/Etl Co-Op",
        "data junior analyst": "Data  Analyst",
        "\N{EM SPACE}3d élève\xa0": "3D Élève",
        "junentry levelior": "",
        "勤務data": "勤務Data",
    },
    fields.iso_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-9", " 2024-02-09", "2024-02-09\n", "2024", ""]
        ),
        None: None,
    },
    fields.host_of: {
        "HTTPS://Jobs.Example:8443/a": "jobs.example",
        "https://a.example?next=https://b.example": "a.example",
        "file:///a": "",
        "jobs.example/a": None,
    },
    fields.town_of: {
        "Old Ash, Elm,  North": "old ash, elm",
        "Remote": None,
        ", North": None,
    },
    fields.region_of: {
        "Old Ash, Elm,  North": "north",
        "Remote": "remote",
        "Ash,": None,
    },
    fields.company_stem: {
        "Birch  Labs, Inc.": "birch labs",
        "Birch Inc Ltd": "birch inc",
        "Zinc": "zinc",
        "Inc.": "inc",
        ". ,": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_functions_return_expected_values(spark, function):
    assert evaluate(spark, function, CASES[function]) == CASES[function]


def strip_html_reference(page: str) -> str:
    """Strip HTML with a naive character-by-character scan, as a reference for `strip_html`.

    Removes script and style elements, replaces remaining tags with spaces and collapses whitespace.
    """
    visible_text = ""
    pos = 0
    page_lower = page.lower()
    while pos < len(page):
        for tag in ("script", "style"):
            open_end = (
                page.find(">", pos) if page_lower.startswith(f"<{tag}", pos) else -1
            )
            if (
                open_end >= 0
                and (close_start := page_lower.find(f"</{tag}>", open_end)) >= 0
            ):
                pos = close_start + len(tag) + 3
                break
        else:
            visible_text = visible_text + page[pos]
            pos = pos + 1
    return " ".join(" ".join(re.split(TAG_PATTERN, visible_text)).split())


WHITESPACE_CHARS = " \n\xa0\x1c\N{LINE SEPARATOR}\N{ZERO WIDTH SPACE}"
MARKUP_TOKENS = [
    "<p>",
    "<script",
    "<STYLE>",
    "</script>",
    "</Style>",
    *"<>aé",
    *WHITESPACE_CHARS,
]


@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP_TOKENS), max_size=16).map("".join), max_size=20
    )
)
def test_strip_html_matches_reference_implementation(pages):
    stripped = strip_html(pa.array(pages, pa.string()))
    assert stripped.to_pylist() == [strip_html_reference(page) for page in pages]


def test_strip_html_whitespace_matches_str_isspace():
    characters = [chr(code_point) for code_point in range(0x3100)]
    stripped = strip_html(pa.array(characters)).to_pylist()
    assert [result == "" for result in stripped] == [
        character.isspace() for character in characters
    ]


def test_strip_html_handles_many_unclosed_tags_within_time_limit():
    start_time = time.monotonic()
    pages = pa.array(["<script>" * 200_000 + "end", "<" * 1_000_000])
    assert strip_html(pages).to_pylist() == ["end", "<" * 1_000_000]
    assert time.monotonic() - start_time < 10
