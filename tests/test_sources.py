"""Raw-response reading, table creation with defaults, type conforming and board addresses."""

from __future__ import annotations

import tempfile

from pyspark.sql import types as T

from pollwise.operators import boards as B
from pollwise.sources import responses as RS


def test_read_responses_whole_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Two raw response files made up for the test.
    with open(f"{folder}/a.json", "w") as fh:
        fh.write('{"response": {"games": []}}\n')
    with open(f"{folder}/b.html", "w") as fh:
        fh.write("<html>\n<body>x</body>\n</html>")
    rows = sorted((r.key.rsplit("/", 1)[-1], r.body) for r in RS.read_responses(spark, folder, "raw").collect())
    assert rows == [("a.json", '{"response": {"games": []}}\n'), ("b.html", "<html>\n<body>x</body>\n</html>")]


def test_ensure_table_keeps_rows_and_applies_defaults(spark):
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ranks"
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("language", T.StringType())])
    RS.ensure_table(spark, "ranks_default_test", schema, location, {"language": "'any'"})
    spark.sql("INSERT INTO ranks_default_test (name) VALUES ('a')")
    RS.ensure_table(spark, "ranks_default_test", schema, location, {"language": "'any'"})
    assert [tuple(r) for r in spark.table("ranks_default_test").collect()] == [("a", "any")]


def test_conform_types_casts_and_renames(spark):
    df = spark.createDataFrame([(4242420, "x", "12")], "appid long, name string, playtime_forever string")
    schema = T.StructType(
        [T.StructField("appid", T.StringType()), T.StructField("game_name", T.StringType()),
         T.StructField("playtime_forever", T.LongType()), T.StructField("img_icon_url", T.StringType())]
    )
    out = RS.conform_types(df, schema, {"name": "game_name"})
    assert [tuple(r) for r in out.collect()] == [("4242420", "x", 12, None)]


def test_board_grid_and_urls(spark):
    rows = [tuple(r) for r in B.board_grid(spark, ["any", "zh"], ["any", "go"]).orderBy("board_seq").collect()]
    base = B.BOARD_BASE_URL
    assert rows == [
        (1, "any", "any", base),
        (2, "any", "go", base + "/go"),
        (3, "zh", "any", base + "?spoken_language_code=zh"),
        (4, "zh", "go", base + "/go?spoken_language_code=zh"),
    ]
