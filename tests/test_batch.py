"""Test the CSV batch job: lossless ingestion, keyed loads and failure recovery."""

import datetime
import math

import pytest
from kithgraph.plans import accounts_sql, social_sql
from kithgraph.sources.inputs import read_csv_tables
from tests.support import (
    rows_of,
    settings,
    write_csv_tables,
)

EXPECTED_SQL = {
    "pagerank": social_sql.PAGERANK,
    "components": social_sql.COMPONENT_SIZES,
    "triangles": social_sql.TRIANGLE_COUNTS,
    "top_influencers": social_sql.TOP_INFLUENCERS,
    "shortest_paths": accounts_sql.INDIRECT_PATHS,
}
MAY = datetime.date(2020, 5, 1)
JUNE = datetime.date(2020, 6, 1)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize("row_end", ["\n", "\r\n"])
def test_quoted_newlines_are_preserved_with_lf_and_crlf_terminators(
    spark, tmp_path, row_end
):
    texts = ["a\r\nb", "a\nb", "a\rb", "last\r", "last\r\n", "plain", " ", None]
    users = [(user_id, text, 30, text) for user_id, text in enumerate(texts)]
    friendships = [(1, 2, MAY, 0.5), (2, 1, None, None)]
    csv_dir = write_csv_tables(tmp_path, row_end, users=users, friendships=friendships)
    tables = read_csv_tables(spark, csv_dir, ["users", "friendships"])
    assert [sorted(rows_of(df)) for df in tables.values()] == [users, friendships]


def test_csv_is_split_into_partitions_when_multiline_is_disabled(spark, tmp_path):
    csv_dir = write_csv_tables(
        tmp_path, "\r\n", users=[(n, "a,b", 30, "Ash") for n in range(500)]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        users_df = read_csv_tables(spark, csv_dir, ["users"], multiline=False)["users"]
        rows = rows_of(users_df.selectExpr("spark_partition_id()", "name", "city"))
    assert (
        len(rows) == 500
        and len(set(rows)) > 5
        and {row[1:] for row in rows} == {("a,b", "Ash")}
    )
