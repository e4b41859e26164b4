"""One node or text that holds most rows must not end up in one task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from almanac.llm import components, exact_dedup
from almanac.llm.scratch import written

ROWS = 40_000
SETTINGS = {  # shuffle every join, and treat a partition of a few kilobytes as a skewed one
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
    "spark.sql.files.maxPartitionBytes": "64KB",
    "spark.sql.files.openCostInBytes": "32KB",
}


@pytest.fixture
def small_skew(spark):
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def rows_by_task(df):
    return Counter(r[0] for r in df.select(F.spark_partition_id(), "*").collect())


@pytest.mark.parametrize("step, hub", [(components._to_smallest, "v"), (components._to_smaller, "u")])
def test_links_of_one_node_are_split(spark, small_skew, step, hub):
    other, at = ("u", ROWS) if hub == "v" else ("v", 2 * ROWS)
    start = ROWS + 1 if hub == "v" else 0
    links = spark.range(start, start + ROWS, 1, 16).select(F.col("id").alias(other), F.lit(at).cast("long").alias(hub))
    tasks = rows_by_task(step(spark, written(spark, links.select("u", "v"), "hub")))
    assert sum(tasks.values()) == ROWS
    assert max(tasks.values()) <= ROWS / 4


@pytest.mark.parametrize("historic", [True, False])
def test_copies_of_one_text_are_split(spark, small_skew, historic):
    text = F.when(F.col("id") < 100, F.col("id").cast("string")).otherwise("the same text")
    documents = spark.range(0, ROWS, 1, 16).select(F.col("id").alias("doc_id"), text.alias("text"))
    known = (F.col("doc_id") < 100) | F.lit(historic)
    tasks = rows_by_task(exact_dedup.exact_duplicates(spark, documents, known))
    assert sum(tasks.values()) == ROWS
    assert max(tasks.values()) <= ROWS / 4
