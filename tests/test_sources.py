import os
import uuid
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tidewater.sources import jdbc

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_partitioned_jdbc_read_returns_every_row(spark, small_dir):
    # An embedded in-memory database of this process stands in for the relational source.
    url = f"jdbc:derby:memory:src{uuid.uuid4().hex[:8]};create=true"
    orders = spark.read.parquet(f"{small_dir}/shop_orders.parquet")
    (
        orders.select(*[F.col(c).alias(c.upper()) for c in orders.columns])
        .write.option("createTableColumnTypes", "STATUS VARCHAR(64)")
        .options(**DERBY)
        .jdbc(url, "shop_orders", properties=DERBY)
    )
    extract = jdbc.read_jdbc(spark, url, "shop_orders", "ID", num_partitions=4, properties=DERBY)
    assert extract.rdd.getNumPartitions() == 4
    cols = ["id", "user_id", "amount", "status", "created_at", "updated_at"]
    got = sorted(tuple(r) for r in extract.select(*[F.col(c.upper()).alias(c) for c in cols]).collect())
    assert got == sorted(tuple(r) for r in orders.select(*cols).collect())
    filtered = jdbc.read_jdbc(spark, url, "shop_orders", properties=DERBY).filter(F.col("STATUS") == "PENDING")
    assert filtered.count() == orders.filter(F.col("status") == "PENDING").count()
