"""Choice of the work folder for sessions that name none."""

from __future__ import annotations

import pytest

from cardlens.session import default_folder


def test_a_cluster_needs_shared_storage():
    assert default_folder("yarn", "hdfs://store/warehouse/") == "hdfs://store/warehouse/_cardlens_checkpoints"
    for warehouse in ("file:/home/me/spark-warehouse", "/home/me/spark-warehouse"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            default_folder("spark://host:7077", warehouse)
