"""Tests for the partition size defaults that ShopDataset sets on a Spark session."""

from basketry.sources.shop import PARTITION_SIZE_CONF, ShopDataset


def test_dataset_sets_partition_sizes_unless_already_configured(spark, odd_folder):
    session, (scan_size_key, shuffle_size_key) = spark.newSession(), PARTITION_SIZE_CONF
    session.conf.set(shuffle_size_key, "200m")
    assert ShopDataset(session, odd_folder).purchases.count() > 0
    assert [session.conf.get(key) for key in (scan_size_key, shuffle_size_key)] == [
        "16m",
        "200m",
    ]
