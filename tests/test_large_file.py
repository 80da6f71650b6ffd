"""Loading with tiny chunks and no broadcast joins: what a file much larger than the others meets."""

import pytest
from pyspark.sql import functions as F

from sheaf.plans import jobs, loading
from sheaf.session import cut_lineage, use_document_json_rules, work_path
from sheaf.sources.tables import read_table
from sheaf.sources.users_table import UsersTable

SHUFFLED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def shuffled(spark):
    before = {k: spark.conf.get(k, None) for k in SHUFFLED}
    for k, v in SHUFFLED.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def tasks_of_largest(df):
    """How many tasks hold records of the file with the most of them."""
    tasks = df.select("file_id", F.spark_partition_id().alias("task")).groupBy("file_id")
    return tasks.agg(F.count("*").alias("n"), F.countDistinct("task").alias("tasks")).orderBy(F.desc("n")).first().tasks


def test_large_file_is_spread_over_tasks(spark, sf001, shuffled):
    use_document_json_rules(spark)
    files, lines = read_table(spark, sf001, "csv_files"), read_table(spark, sf001, "csv_lines")
    found = loading.file_records(files, lines, chunk_lines=10)
    assert tasks_of_largest(found) > 4
    records = cut_lineage(found)
    plan = cut_lineage(loading.file_plan(files, records))
    scanned = loading.scanned_records(records, plan)
    assert tasks_of_largest(scanned) > 4
    validated = cut_lineage(loading.validated_records(scanned))
    outcomes = loading.with_id_offsets(cut_lineage(loading.load_outcomes(plan, validated)))
    assert tasks_of_largest(loading.stored_rows(validated, outcomes, 1)) > 4


def test_records_are_read_again_without_moving_texts(spark, sf001, shuffled):
    found = loading.file_records(read_table(spark, sf001, "csv_files"), read_table(spark, sf001, "csv_lines"))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chunk_size_changes_nothing(spark, data_root, folder, shuffled):
    tables = f"{data_root}/{folder}"
    files, lines = read_table(spark, tables, "csv_files"), read_table(spark, tables, "csv_lines")
    table = UsersTable(spark, work_path(spark, "users"), earlier=read_table(spark, tables, "user_store")).create()
    use_document_json_rules(spark)
    _, rows = loading.load(files, lines, table, "small-chunks", chunk_lines=3)
    assert sorted(rows.collect()) == sorted(jobs.loaded_user_rows(spark, tables).collect())


def test_headers_are_laid_out_by_several_tasks(spark):
    files = spark.range(40).coalesce(1).selectExpr("id as file_id", "timestamp_seconds(id) as arrived_at", "string(null) as batch_size")
    headers = files.selectExpr("file_id", "0L as record_index", "'name.firstName,name.lastName,age' as record")
    plan = loading.file_plan(files, headers)
    assert plan.select(F.spark_partition_id().alias("task")).distinct().count() > 1
