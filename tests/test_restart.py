"""Stored stages after an interrupted run, and streams next to similar tables."""

import shutil
from pathlib import Path

import pytest

from tunefair.sources import read_table, stage_once, stream_table


def test_unfinished_stage_is_written_again(spark, tmp_path):
    (tmp_path / "labels/attempt=0/_temporary").mkdir(parents=True)
    df = spark.range(5)
    assert stage_once(df, f"{tmp_path}/labels").count() == 5
    assert stage_once(spark.range(9), f"{tmp_path}/labels").count() == 5


@pytest.mark.parametrize("folder", [False, True])
def test_stream_reads_only_the_named_table(spark, data_dir, tmp_path, folder):
    source = Path(data_dir, "sf0.001/search_responses.parquet")
    for name in ("search_responses.parquet", "search_responses.parquet_old"):
        if folder:
            (tmp_path / name).mkdir()
        shutil.copy(source, tmp_path / name / "part-0.parquet" if folder else tmp_path / name)
    query = stream_table(spark, str(tmp_path), "search_responses").writeStream.format("memory").queryName("seen").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("seen").count() == read_table(spark, str(source.parent), "search_responses").count()
