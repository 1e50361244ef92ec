"""Physical-plan checks: the chain stays JVM-side, predicates reach the scan,
rankings keep k rows per group before shuffling, and no full table is sorted
in a single partition."""

import re

from tunefair.plans import catalog, labels, rankings, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_chain_has_no_python(spark, data_dir):
    for job in (catalog.prepared_catalog, catalog.split_catalog):
        text = plan(job(spark, f"{data_dir}/sf0.01"))
        assert "Python" not in text and "ArrowEval" not in text


def test_label_filter_reaches_the_scan_once(spark, data_dir):
    text = plan(labels.artist_labels(spark, f"{data_dir}/sf0.01"))
    assert text.count("FileScan parquet") == 1
    assert re.search(r"PushedFilters: \[[^\]]*In\(gender", text)
    assert "ReadSchema: struct<name:string,gender:string>" in text


def test_rankings_limit_before_shuffle(spark, data_dir):
    text = plan(rankings.balanced_popularity_ranking(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "TakeOrderedAndProject" in text


def test_single_partition_work_is_on_aggregates(spark, data_dir):
    """Every single-partition exchange in the split plan sits above an
    aggregate: it sees one row per distinct year, never the whole table."""
    text = plan(catalog.split_catalog(spark, f"{data_dir}/sf0.01"))
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            below = []
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                below.append(nxt)
            assert any("HashAggregate" in b for b in below[:3]), "\n".join([line] + below[:5])


def test_correlation_is_plain_sums(spark, data_dir):
    text = plan(reports.correlation_pairs(spark, f"{data_dir}/sf0.001"))
    assert "covar" not in text and "Python" not in text


def test_reports_accept_a_stored_prepared_table(spark, data_dir, tmp_path):
    from compare import normalized

    root = f"{data_dir}/sf0.001"
    stored_path = str(tmp_path / "prepared")
    catalog.prepared_catalog(spark, root).write.parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    for job in (reports.female_share_by_year, rankings.balanced_popularity_ranking, reports.correlation_table):
        assert normalized(job(spark, root, prepared=stored).collect()) == normalized(job(spark, root).collect())
