"""Every query that SQL can state, compared with DuckDB, on ordinary and on odd rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_tables_equal, connect
from tests.odd_tables import write_fuzzed_tables
from worthline.queries import sql
from worthline.queries.listing import QUERIES
from worthline.schemas.bronze import TICKER_FILES
from worthline.sources.dataset import Dataset
from worthline.sources.ticker_lists import read_ticker_texts

QUERIES_WITH_SQL = {name: name for name in QUERIES if sql.has_sql_file(name)}
QUERIES_WITH_SQL["api_run_log"] = "log_from_responses"

BRONZE_QUERY_BY_TABLE = {
    "company_profile": "bronze_profile",
    "income_statement": "bronze_income",
    "balance_sheet": "bronze_balance",
    "cashflow": "bronze_cashflow",
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def folders(folder, tmp_path_factory):
    odd = tmp_path_factory.mktemp("odd")
    write_fuzzed_tables(odd, seed=1)
    return {"ordinary": folder, "odd": str(odd)}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Start all selected queries, a few at a time: one small query leaves most cores idle."""

    def run(name, rows):
        return QUERIES[name](spark, folders[rows]).toArrow()

    selected = [
        (item.callspec.params["name"], item.callspec.params["rows"])
        for item in request.session.items
        if item.originalname == test_query_equals_its_sql.__name__
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run, *case) for case in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("rows", ["ordinary", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_equals_its_sql(results, folders, name, rows):
    expected = (
        connect(folders[rows])
        .sql(sql.load_sql(QUERIES_WITH_SQL[name]))
        .to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_tables_equal(results[name, rows].result(), expected)


def test_ticker_texts_equal_their_sql(spark, folder):
    tickers = read_ticker_texts(Dataset(spark, folder).read(TICKER_FILES))
    expected = connect(folder).sql(sql.load_sql("listed_tickers"))
    assert_tables_equal(tickers.toArrow(), expected.to_arrow_table())


def load_api_responses(database):
    for table, query in BRONZE_QUERY_BY_TABLE.items():
        database.execute(f"CREATE TABLE grown_{table} AS FROM {table}")
        columns = ", ".join(database.table(table).columns)
        database.execute(
            f"INSERT INTO grown_{table} SELECT {columns} FROM ({sql.load_sql(query)})"
        )
        database.execute(f"CREATE OR REPLACE VIEW {table} AS FROM grown_{table}")


def test_watchlist_changes_equal_two_separate_screens(spark, folder):
    database = connect(folder)
    database.execute(f"CREATE TABLE earlier AS {sql.load_sql('ranked_companies')}")
    load_api_responses(database)
    expected = database.sql(f"""
        SELECT ticker, if(a.qualifies, 'entered', 'left') AS movement,
            b.margin_of_safety AS margin_before, a.margin_of_safety AS margin_after,
            b.quality_score AS score_before, a.quality_score AS score_after
        FROM earlier b FULL JOIN ({sql.load_sql("ranked_companies")}) a USING (ticker)
        WHERE (a.qualifies IS TRUE) <> (b.qualifies IS TRUE)
        """)
    actual = QUERIES["watchlist_changes"](spark, folder)
    assert_tables_equal(actual.toArrow(), expected.to_arrow_table())


def test_daily_run_equals_a_ranking_of_the_grown_tables(spark, folder):
    database = connect(folder)
    load_api_responses(database)
    expected = database.sql(f"""
        SELECT ticker, sector, current_price, intrinsic_value, margin_of_safety, quality_score,
            row_number() OVER (ORDER BY r.overall_rank) AS overall_rank,
            row_number() OVER (PARTITION BY sector ORDER BY r.overall_rank) AS sector_rank,
            qualifies AND row_number() OVER (PARTITION BY qualifies ORDER BY r.overall_rank) <= 25
                AS on_watchlist
        FROM ({sql.load_sql("ranked_companies")}) r
        SEMI JOIN ({sql.load_sql("ticker_universe_load")}) USING (ticker)
        """)
    actual = QUERIES["daily_screening_run"](spark, folder)
    assert_tables_equal(actual.toArrow(), expected.to_arrow_table())


@pytest.mark.parametrize("rows", ["ordinary", "odd"])
def test_the_mart_equals_its_sql_but_for_the_numbering(spark, folders, rows):
    facts = QUERIES["dashboard_mart_build"](spark, folders[rows]).toArrow()
    expected = connect(folders[rows]).sql(sql.load_sql("dated_facts")).to_arrow_table()
    assert facts["company_key"].null_count == 0
    assert_tables_equal(facts.drop_columns("company_key"), expected)
