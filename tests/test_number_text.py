from types import SimpleNamespace

import pytest

from riskframe.functions import parse_decimal
from riskframe.runtime import checkpoint_root
from riskframe.sources.score_files import scored_rows


def test_line_breaks_are_not_numbers(spark):
    texts = [" 1.5\t", "1.5\n", "1.5\r", "-.5e1", "\n1"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.v for r in frame.select("i", parse_decimal("t").alias("v")).orderBy("i").collect()] == [1.5, None, None, -5.0, None]
    lines = [(1, "f", 1, "svm"), (1, "f", 2, "7 0.5"), (1, "f", 3, "7 0.5\r"), (1, "f", 4, "7")]
    assert scored_rows(spark.createDataFrame(lines, "run_id long, file_name string, line_no int, line string")).count() == 1


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
