"""The command-line entry point runs a job by name and stores its result."""

import tempfile

import pytest

from tunefair.__main__ import jobs, main


def test_jobs_need_only_spark_and_root():
    found = jobs()
    assert "balanced_popularity_ranking" in found and "stream_track_hits" in found
    assert "stored_split" not in found


def test_main_writes_result_once(spark, data_dir):
    out = f"{tempfile.mkdtemp(prefix='cli-')}/labels"
    main(["resolve_artist_labels", f"{data_dir}/sf0.001", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["resolve_artist_labels", f"{data_dir}/sf0.001", out])
