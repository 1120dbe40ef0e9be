from coread.session import ROCKSDB_PROVIDER, apply_runtime_defaults


def test_runtime_defaults_apply_only_to_unset_configs(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "8m")
    apply_runtime_defaults(session)
    assert session.conf.get("spark.sql.files.openCostInBytes") == "8m"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_coalesced_shuffle_partitions_stay_small_for_large_input(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    df = (
        apply_runtime_defaults(session)
        .range(2_000_000)
        .selectExpr("id", *(f"xxhash64(id, {seed})" for seed in range(8)))
    )
    # The hash columns total 128 MB regardless of compression.
    assert df.repartition("id").rdd.getNumPartitions() >= 8


def test_state_store_provider_defaults_to_rocksdb(spark):
    session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.unset(provider_key)
    assert session.conf.get(provider_key) != ROCKSDB_PROVIDER
    assert apply_runtime_defaults(session).conf.get(provider_key) == ROCKSDB_PROVIDER


def test_large_parquet_rows_do_not_retain_large_off_heap_buffers(spark, tmp_path):
    session = apply_runtime_defaults(spark.newSession())
    path = f"{tmp_path}/long"
    direct_memory_metric = getattr(
        getattr(spark._jvm.org.apache.spark.metrics, "DirectPoolMemory$"), "MODULE$"
    )
    baseline_bytes = direct_memory_metric.getMetricValue(None)
    # The hashes total 51 MB and compress poorly.
    text_expr = "array_join(transform(sequence(1, 4000), n -> sha2(concat(id, ' ', n), 512)), '') AS text"
    session.range(100, numPartitions=1).selectExpr(text_expr).write.parquet(path)
    assert (
        session.read.parquet(path).selectExpr("sum(length(text))").first()[0]
        == 100 * 4000 * 128
    )
    assert direct_memory_metric.getMetricValue(None) - baseline_bytes < 20_000_000
