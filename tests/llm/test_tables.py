"""Storing tables of whole texts, made up for the tests."""

import pyarrow as pa
import pytest

from tunefair.llm.tables import Stages, stored

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("store", [stored, lambda df, name: Stages(df.sparkSession).store(df, name)], ids=["stored", "stages"])
def test_python_workers_get_long_texts_in_small_batches(spark, store):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "bytes"])

    before = spark.conf.get(LIMIT, None)
    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('word ', 2000) AS text")
    found = store(texts.mapInArrow(sizes, "n long, bytes long"), "batch-sizes").collect()
    assert sum(r["n"] for r in found) == 3000
    assert max(r["bytes"] for r in found) < 8 << 20
    assert spark.conf.get(LIMIT, None) == before
