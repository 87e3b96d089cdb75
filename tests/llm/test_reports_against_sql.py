import math

from tests.compare import assert_tables_equal, connect
from tests.llm.corpus import make_df
from tests.llm.test_embeddings import VECTORS_SCHEMA, make_clustered_vectors
from worthline.llm.queries import similar_documents, similar_embeddings
from worthline.llm.sql import SIMILAR_DOCUMENTS, SIMILAR_EMBEDDINGS


def assert_components_match_sql(report, sql, sf_dir):
    expected = connect(sf_dir).sql(sql).to_arrow_table()
    assert len(expected["component_id"].unique()) < len(expected)
    assert_tables_equal(report.toArrow(), expected)


def test_similar_documents_match_reference_sql(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    assert_components_match_sql(
        similar_documents(spark, sf_dir), SIMILAR_DOCUMENTS, sf_dir
    )


def test_similar_embeddings_match_reference_sql(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors = [
        *make_clustered_vectors(300).tolist(),
        *[*invalid_vectors, [1.0, 2.0]] * 6,
    ]
    rows = [(n, vector, (0, 1, None)[n % 3]) for n, vector in enumerate(vectors)]
    make_df(spark, rows, VECTORS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_components_match_sql(
        similar_embeddings(spark, tmp_path), SIMILAR_EMBEDDINGS, tmp_path
    )
