from __future__ import annotations

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from custlens import runtime
from custlens.models.purchases import PURCHASE_LIKELIHOOD, PurchaseModel
from custlens.operators.strongest_rules import _iter_product_rules
from custlens.schemas import INVOICE_LINES, SchemaError, require_schema
from custlens.sources.sheets import Workbook
from tests.support import collect_rows


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        runtime.new_scratch_path(spark, "trial") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get(runtime.CHECKPOINT_SETTING))


def test_shared_dir_has_no_local_fallback_on_a_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(cluster_session)


def test_materialized_dataframe_is_unaffected_by_source_overwrite(spark, output):
    spark.range(3).write.parquet(output)
    materialized_df = runtime.materialize(spark.read.parquet(output))
    spark.range(10, 11).write.parquet(output, mode="overwrite")
    assert collect_rows(materialized_df) == [(0,), (1,), (2,)]


def test_concurrent_actions_inherit_local_properties_and_propagate_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("custlens.trial", "yes")
    results = runtime.run_concurrently(
        spark, lambda: context.getLocalProperty("custlens.trial"), int
    )
    assert results == ["yes", 0]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, int, lambda: 1 / 0)


def test_executor_code_unpickles_without_importing_the_package(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'custlens' not in sys.modules"
    payload = cloudpickle.dumps(
        [Workbook, _iter_product_rules, PURCHASE_LIKELIHOOD, PurchaseModel]
    )
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_require_schema_reports_all_mismatches(shop):
    invalid_df = shop.drop("country").withColumn("price", F.col("price").cast("string"))
    with pytest.raises(
        SchemaError, match="price is string, not double; column country is missing"
    ):
        require_schema(invalid_df, INVOICE_LINES)


def test_require_schema_ignores_column_order_and_case_and_widens_numeric_types(shop):
    variant_df = shop.withColumns(
        {"quantity": F.col("quantity").cast("int"), "note": F.lit(1)}
    )
    variant_df = variant_df.select(
        *[F.col(name).alias(name.upper()) for name in variant_df.columns[::-1]]
    )
    validated_df = require_schema(variant_df, INVOICE_LINES)
    assert validated_df.dtypes == shop.dtypes
    assert collect_rows(validated_df) == collect_rows(shop)
