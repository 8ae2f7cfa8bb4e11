"""Form values at the edge of what is accepted; all rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest
from builders import  tables
from loket.sources.tables import read_table
from loket.streaming.common import stream_table


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_files_and_folders_of_parts(spark, small, tmp_path, parts):
    log = read_table(spark, small, "order_posts")
    log.repartition(parts).write.parquet(str(tmp_path / "in" / "order_posts.parquet"))
    read_table(spark, small, "form_posts").write.parquet(str(tmp_path / "in" / "form_posts.parquet"))
    stream = stream_table(spark, str(tmp_path / "in"), "order_posts")
    query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start(str(tmp_path / "out"))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == log.count()
