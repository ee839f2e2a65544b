"""Session helpers."""


def test_scale_settings_grow_with_input():
    from eventflow.session import scale_settings

    small = scale_settings(10 * 2**30)
    large = scale_settings(100 * 2**40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    partitions = int(large["spark.sql.shuffle.partitions"])
    # A partition's share stays below what one task can sort on disk, and the
    # blocks between scan tasks and partitions stay few enough to track.
    assert 100 * 2**40 / partitions < 16 * 2**30
    assert partitions * 100 * 2**40 / (256 * 2**20) < 5e9


def test_fresh_paths_live_under_the_checkpoint_folder(spark):
    from eventflow.session import fresh_path, materialize, shared_dir

    base = shared_dir(spark)
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(base) and b.startswith(base)
    df = materialize(spark.range(10).selectExpr("id * 2 AS v"))
    assert sorted(r["v"] for r in df.collect()) == list(range(0, 20, 2))
