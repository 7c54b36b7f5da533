from vlake.session import checkpoint_dir, scratch_path, stored


def test_scratch_path_keeps_its_length(spark):
    first = scratch_path(spark, "job")
    for _ in range(200):
        assert len(scratch_path(spark, "job")) == len(first)
    assert first.startswith(checkpoint_dir(spark))


def test_stored_table_reads_back(spark):
    df = stored(spark.range(5), "numbers")
    assert df.count() == 5
