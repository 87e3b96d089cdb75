"""Tests that ratios are corrected incrementally when statements arrive in separate batches."""

from decimal import Decimal
from itertools import count

import pytest

from tests.rows import day, frame, collect_sorted_rows
from tests.rows import make_response as answer
from worthline.plans.bronze import complete_ratios, load_days
from worthline.plans.ledger import Ledger
from worthline.schemas.bronze import API_RESPONSES, DATA_TABLES, RATIOS_TTM

QUARTER = Decimal("0.25")
_response_ids = count(1)


def make_unique_response(endpoint, record, ticker="AAA", **columns):
    return answer(
        endpoint, record, ticker=ticker, response_id=next(_response_ids), **columns
    )


def ratios(ticker="AAA", **columns):
    return make_unique_response(
        "ratios", {"priceToEarningsRatioTTM": 9}, ticker, **columns
    )


def make_statement_responses(net_income):
    return make_unique_response(
        "income", {"netIncome": net_income}
    ), make_unique_response("balance", {"totalEquity": 8})


@pytest.fixture
def arrive(warehouse):
    return lambda *rows, label="": complete_ratios(
        warehouse, frame(API_RESPONSES, *rows), label
    )


def test_batch_writes_only_changed_rows(spark, warehouse, arrive):
    first_batch = [
        ratios(),
        ratios(fetch_date=day(2)),
        *(ratios(f"T{n}") for n in range(50)),
    ]
    assert arrive(*first_batch) == 52
    assert arrive(*make_statement_responses(2), first_batch[5]) == 1
    assert arrive(*make_statement_responses(2)) == 0

    stored_df = warehouse.read(RATIOS_TTM)
    assert collect_sorted_rows(
        stored_df.dropna(subset="roe"), "fmp_fetch_date", "roe"
    ) == [(day(1), QUARTER)]
    assert stored_df.count() == 52
    assert collect_sorted_rows(
        spark.table(warehouse.sql_name(RATIOS_TTM))
    ) == collect_sorted_rows(stored_df)


def test_correction_can_set_roe_to_null_and_preserves_historical_rows(
    warehouse, arrive
):
    warehouse.replace({RATIOS_TTM: frame(RATIOS_TTM, {"roe": 0.25}, {"roe": 0.25})})
    assert arrive(ratios(), *make_statement_responses(4)) == 1
    null_income_responses = make_statement_responses(None)
    assert [arrive(*null_income_responses, label="replayed") for _ in range(2)] == [
        1,
        0,
    ]
    assert collect_sorted_rows(warehouse.read(RATIOS_TTM), "roe") == [
        (None,),
        (QUARTER,),
        (QUARTER,),
    ]


def test_late_response_adds_one_row_and_corrections_keep_ledger_balanced(
    spark, warehouse, arrive
):
    initial_responses = [ratios(), ratios("BBB"), ratios("CCC")]
    load_days(warehouse, frame(API_RESPONSES, *initial_responses), tables=DATA_TABLES)
    assert arrive(*make_statement_responses(2)) == 1
    load_days(
        warehouse,
        frame(API_RESPONSES, *initial_responses, ratios()),
        tables=DATA_TABLES,
    )

    Ledger(warehouse, DATA_TABLES).require_balanced()
    assert (
        collect_sorted_rows(warehouse.read(RATIOS_TTM).filter("ticker = 'AAA'"), "roe")
        == [(QUARTER,)] * 2
    )
    assert spark.table(f"{warehouse.sql_name(RATIOS_TTM)}_files").count() == 5
