import pytest

from tests.rows import (
    collect_by_ticker,
    frame,
    make_timestamp,
    make_page,
    collect_sorted_rows,
)
from worthline.operators import pages, universe
from worthline.operators.checks import CheckFailed
from worthline.plans.universe import (
    load_universe,
    merge_universe,
    refresh_tickers,
    scan_ticker_lists,
)
from worthline.schemas.bronze import (
    CONSTITUENT_PAGES,
    INDEX_TICKERS,
    REJECTED_FILES,
    REJECTED_PAGES,
    TICKER_FILES,
    TICKER_REGISTER,
)
from worthline.sources.ticker_lists import read_ticker_texts

# Synthetic, deliberately malformed HTML.
MESSY_PAGE = """
<script>document.write("<table><tr><th>Wrong</th></tr></table>")</script>
<!-- <table><tr><th>Wrong</th></tr></table> -->
<TABLE class=it's><thead><TR><TH>Security<th title='a > b'> Symbol\n</thead>
<tbody><tr><td><a title="x > y"><b>AT&amp;T</b>  Caf&#233;</a>&nbsp;<!-- <td> --><td>NA<td>extra
<tr><td>1 < 2 &lt;td&gt;</td></tr>
<tr></tr>
</table><table><tr><th>Later</th></tr><tr><td>ignored</td></tr></table>
"""


def make_pages_df(*rows):
    return frame(CONSTITUENT_PAGES, *rows)


def test_extracts_cells_from_malformed_html():
    cells_df = pages.extract_table_cells(
        make_pages_df({"html": MESSY_PAGE}, {"html": None}, {"html": "<p>"})
    )
    assert collect_sorted_rows(cells_df, "row_pos", "header", "cell") == [
        (1, "Security", "AT&T  Café"),
        (1, "Symbol", "NA"),
        (2, "Security", "1 < 2 <td>"),
        (2, "Symbol", None),
        (3, "Security", None),
        (3, "Symbol", None),
    ]


def test_page_validation_reports_first_failed_check():
    cases = [
        (make_page(("A", "a"), ("A", "b")), "ok", None, 2, 0),
        (make_page(("", "a"), status=None), "http_error", None, 1, 1),
        ({"html": None}, "no_table", "Security,Symbol", 0, 0),
        ({"html": "<table></table>"}, "missing_columns", "Security,Symbol", 0, 0),
        (
            {"html": "<table><tr><th>symbol<th>Security<tr><td>"},
            "missing_columns",
            "Symbol",
            1,
            0,
        ),
        (make_page(), "no_rows", None, 0, 0),
        (make_page(("&nbsp;", "a"), ("A" * 21, "b")), "null_ticker", None, 2, 1),
        (make_page(("A" * 21, "a")), "too_long", None, 1, 0),
        (make_page(("A", "a" * 256)), "too_long", None, 1, 0),
        (make_page(("A" * 20, "😀" * 255), ("B", "")), "ok", None, 2, 0),
    ]
    member_lists_df = pages.member_lists(make_pages_df(*(case[0] for case in cases)))
    actual = collect_sorted_rows(
        member_lists_df,
        "page_id",
        "verdict",
        "missing_columns",
        "data_rows",
        "null_tickers",
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_finds_duplicate_tickers_after_normalization():
    pages_df = make_pages_df(
        make_page(("ab.c", "x"), ("", "y"), (" AB-C", "z")),
        make_page(("AB-C", "other")),
    )
    assert collect_sorted_rows(pages.find_duplicate_tickers(pages_df)) == [
        (1, 1, "AB-C", "x", 2, True),
        (1, 3, "AB-C", "z", 2, False),
    ]


def test_load_keeps_first_row_per_ticker_from_latest_valid_pages(warehouse):
    warehouse.replace({INDEX_TICKERS: frame(INDEX_TICKERS, {"ticker": "GONE"})})
    pages_df = make_pages_df(
        make_page(("OLD", "Old")),
        make_page(("BF.B", "First"), ("bf-b", "Second"), fetched_at=make_timestamp(2)),
        make_page(("BAD", "Bad"), fetched_at=make_timestamp(3), status=503),
        make_page(("BF-B", "Third"), ("NA", ""), list_id=2),
    )
    assert load_universe(warehouse, pages_df, make_timestamp(9, 5)) == (1, 2, 2)
    load_metadata = ("Wikipedia", make_timestamp(9).date(), make_timestamp(9, 5))
    assert collect_sorted_rows(warehouse.read(INDEX_TICKERS)) == [
        ("BF-B", "First", *load_metadata),
        ("NA", None, *load_metadata),
    ]
    assert collect_sorted_rows(
        warehouse.read(REJECTED_PAGES), "page_id", "verdict"
    ) == [(3, "http_error")]


@pytest.mark.parametrize("job", [load_universe, merge_universe])
def test_preserves_existing_rows_when_no_page_is_valid(warehouse, job):
    warehouse.replace({INDEX_TICKERS: frame(INDEX_TICKERS, {"ticker": "OLD"})})
    with pytest.raises(CheckFailed, match="empty"):
        job(warehouse, make_pages_df(make_page()))
    assert collect_sorted_rows(warehouse.read(INDEX_TICKERS), "ticker") == [("OLD",)]


@pytest.mark.parametrize("tickers", [["A", "A"], ["A", None]], ids=str)
def test_rejects_duplicate_or_null_tickers_before_writing(warehouse, tmp_path, tickers):
    with pytest.raises(CheckFailed):
        refresh_tickers(
            warehouse, frame(INDEX_TICKERS, *({"ticker": t} for t in tickers))
        )
    assert not list(tmp_path.rglob("*.parquet"))


def test_merge_tracks_changes_and_is_idempotent(warehouse):
    existing_names = {"SAME": None, "NAME": "Before", "GONE": "Gone"}
    warehouse.replace(
        {
            INDEX_TICKERS: frame(
                INDEX_TICKERS,
                *(
                    {"ticker": t, "company_name": existing_names[t]}
                    for t in existing_names
                )
            )
        }
    )
    pages_df = make_pages_df(
        make_page(("SAME", ""), ("NAME", "before"), ("NEW", "New"))
    )
    columns = (
        "ticker",
        "company_name",
        "previous_name",
        "action",
        "is_member",
        "load_ts",
    )
    for load_day in (5, 6):
        merge_universe(warehouse, pages_df, make_timestamp(load_day))
        assert collect_sorted_rows(warehouse.read(TICKER_REGISTER), *columns) == [
            ("GONE", "Gone", "Gone", "departed", False, make_timestamp(1)),
            ("NAME", "before", "Before", "renamed", True, make_timestamp(5)),
            ("NEW", "New", None, "added", True, make_timestamp(5)),
            ("SAME", None, None, "kept", True, make_timestamp(1)),
        ]
    merge_universe(warehouse, make_pages_df(make_page(("GONE", "Back"), page_id=2)))
    assert (
        collect_by_ticker(warehouse.read(TICKER_REGISTER), "action")["GONE"] == "added"
    )


def test_membership_intervals_skip_invalid_pages_and_restart_on_reentry(
    many_partitions,
):
    a, b = ("A", "a"), ("B", "b")
    pages_df = make_pages_df(
        make_page(a, a, b),
        make_page(b, fetched_at=make_timestamp(2), status=500),
        make_page(b, fetched_at=make_timestamp(3)),
        make_page(a, fetched_at=make_timestamp(3)),
        make_page(a, b, fetched_at=make_timestamp(4)),
        make_page(b, list_id=2, fetched_at=make_timestamp(5)),
    )
    assert collect_sorted_rows(
        universe.build_membership_intervals(pages.member_lists(pages_df))
    ) == [
        (1, "A", make_timestamp(1), None, 3),
        (1, "B", make_timestamp(1), make_timestamp(3), 1),
        (1, "B", make_timestamp(4), None, 1),
        (2, "B", make_timestamp(5), None, 1),
    ]


def test_ticker_lists_parse_identically_from_directory_and_table(warehouse, tmp_path):
    lines = [
        '\ufeff"Ticker",x',
        "brk.b",
        '" BRK-B","a, b"',
        "",
        "NULL",
        "#1",
        "Ticker",
        "0070",
    ]
    csv_by_filename = {
        "my list ö.csv": "\r\n".join(lines),
        "wrong.csv": "Symbol\nAAA\n",
        "late.csv": "\nTicker\nBBB\n",
        "nothing.csv": "",
    }
    input_dir = tmp_path / "lists"
    input_dir.mkdir()
    for name, content in csv_by_filename.items():
        (input_dir / name).write_bytes(content.encode())
    expected = [("#1", 1), ("0070", 1), ("BRK-B", 2), ("NULL", 1), ("TICKER", 1)]

    assert (
        collect_sorted_rows(
            scan_ticker_lists(warehouse, str(input_dir)), "ticker", "line_count"
        )
        == expected
    )
    rejection_reasons = {
        path.split("/")[-1]: reason
        for path, reason in warehouse.read(REJECTED_FILES).collect()
    }
    assert rejection_reasons == {
        "wrong.csv": "wrong_header",
        "late.csv": "wrong_header",
        "nothing.csv": "empty",
    }
    files_df = frame(
        TICKER_FILES,
        {"csv_text": None},
        *({"csv_text": t} for t in csv_by_filename.values())
    )
    assert (
        collect_sorted_rows(read_ticker_texts(files_df), "ticker", "line_count")
        == expected
    )
