"""Properties: partitioning, reruns and tenants do not change results; plans stay on the JVM."""

from pyspark.sql import functions as F

from conftest import data_dir
from newsloom.plans import clicklog, stores, taste
from newsloom.plans.inputs import DEFAULT_AS_OF, TasteInputs, window_clicks
from newsloom.sources.tables import load
from oracle import spark_rows


def test_result_does_not_depend_on_partitioning(spark, workdir):
    root = data_dir("sf0.01")
    lines = load(spark, root, "click_lines").repartition(13, "hour")
    lines.write.parquet(f"{workdir}/click_lines.parquet")
    for name in ("feed_lines", "user_history"):
        load(spark, root, name).repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    assert spark_rows(taste.recency_ranked_lists(spark, workdir)) == spark_rows(taste.recency_ranked_lists(spark, root))


def test_history_upsert_is_idempotent(spark, workdir):
    root = data_dir("sf0.01")
    once = stores.history_upsert(spark, root, store=f"{workdir}/h")
    table = stores.history_table(spark, f"{workdir}/h")
    stores.upsert_history(window_clicks(spark, root, DEFAULT_AS_OF, 4), table, None, DEFAULT_AS_OF)
    assert spark_rows(table.read()) == spark_rows(once)


def test_tenants_do_not_affect_each_other(spark, workdir):
    root = data_dir("sf0.01")
    for name in ("click_lines", "feed_lines", "user_history"):
        load(spark, root, name).where(F.col("tenant_id") == "coastpost").write.parquet(f"{workdir}/{name}.parquet")
    alone = spark_rows(taste.recency_ranked_lists(spark, workdir))
    together = spark_rows(taste.recency_ranked_lists(spark, root).where(F.col("tenant_id") == "coastpost"))
    assert alone == together


def test_unread_candidates_never_meet_history(spark):
    root = data_dir("sf0.01")
    merged = taste.merged_history(spark, root)
    unread = taste.unread_candidates(spark, root)
    assert unread.join(merged, ["tenant_id", "user_id", "article_id"], "left_semi").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_or_cartesian_nodes(spark):
    inputs = TasteInputs.load(spark, data_dir("sf0.01"))
    for df in (inputs.ranked(), inputs.trending(), inputs.merged):
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan


def test_window_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(clicklog.article_click_counts(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(hour), GreaterThanOrEqual(hour," in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "line" in read_schema and "file_key" not in read_schema
