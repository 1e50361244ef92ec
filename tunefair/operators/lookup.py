"""Distributed lookups against an outside service.

Instead of one sequential loop calling a web API per name or per batch of
ids, the keys are spread over tasks and each task calls a caller-supplied
resolver for its rows. A failing call becomes a row with its error message,
never a reused earlier answer, so failures can be routed to a retry table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunefair.sources.sinks import finished_stage, stage_once, write_stage


def enrich_batches(
    batches: DataFrame,
    key: str,
    resolver: Callable[[object], object],
    payload: str,
    payload_type: T.DataType,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Call ``resolver(row[key])`` once per row and store the answers.

    The result has the input columns, ``payload`` (the resolver's answer, of
    ``payload_type``; NULL on failure) and ``error`` (NULL on success, else the
    failure message). ``partitions`` spreads the rows over that many tasks,
    which bounds the concurrent calls. The table is written to ``out`` once
    and read back: Spark may run a task again after a lost executor, and the
    stored answers keep every later stage consistent. The write fails if
    ``out`` exists.
    """
    schema = T.StructType(
        batches.schema.fields + [T.StructField(payload, payload_type, True), T.StructField("error", T.StringType(), True)]
    )

    def call_each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            answers, errors = [], []
            for value in frame[key]:
                try:
                    answers.append(resolver(value))
                    errors.append(None)
                except Exception as exc:
                    answers.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield frame.assign(**{payload: answers, "error": errors})

    spread = batches.repartition(partitions) if partitions else batches
    return write_stage(spread.mapInPandas(call_each, schema), out)


def ask_in_waves(batches: DataFrame, ask: Callable[[DataFrame], DataFrame], out: str, batch: str = "batch_no", wave_size: int = 10_000) -> DataFrame:
    """The answers of ``ask`` to all ``batches``, asked and stored in waves.

    ``batches`` has one row per call, numbered from 0 by ``batch``; ``ask`` turns
    some of them into their answers, failed calls included. The batches and each
    finished wave are stored under ``out``. A job started again with the same
    ``out`` reads what is there and asks only for what its first run didn't finish.
    """
    work = stage_once(batches, f"{out}/batches")
    waves = max(1, -(-work.count() // wave_size))
    done = None
    for wave in range(waves):
        answers = finished_stage(work.sparkSession, f"{out}/wave-{wave}")
        if answers is None:
            answers = stage_once(ask(work.where(F.floor(F.col(batch) / wave_size) == wave)), f"{out}/wave-{wave}")
        done = answers if done is None else done.unionByName(answers)
    return done


def answers_from_table(source: DataFrame, key: str, keys: str, payload: str) -> Callable[[DataFrame], DataFrame]:
    """An ``ask`` that looks keys up in a table instead of calling a service.

    ``source`` has one row per ``key``. A batch's ``keys`` are answered by an array
    ``payload`` of the other columns, in the order of the keys, NULL for unknown
    ones; ``error`` is NULL.
    """
    known = source.select(F.col(key).alias("_key"), F.struct(*[c for c in source.columns if c != key]).alias("_answer"))

    def ask(batches: DataFrame) -> DataFrame:
        own = [c for c in batches.columns if c != keys]
        asked = batches.select(*own, F.posexplode(keys).alias("_pos", "_key")).join(known, "_key", "left")
        rows = asked.groupBy(*own).agg(F.array_sort(F.collect_list(F.struct("_pos", "_key", "_answer"))).alias("_rows"))
        values = lambda field: F.transform("_rows", lambda r: r[field])
        return rows.select(*own, values("_key").alias(keys), values("_answer").alias(payload), F.lit(None).cast("string").alias("error"))

    return ask
