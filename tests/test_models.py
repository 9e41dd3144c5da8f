"""Models judged on held-out rows, and the near-duplicate grouping on made-up texts."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from strata.plans import reviews
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def mid_dir():
    return data_dir("sf0.01")


def test_near_duplicates_group_variants_not_strangers(spark, tmp_path):
    # Made-up review texts for the test: two variants of one message and one unrelated message.
    rows = [
        ("r1", "o1", 5, None, "Produto muito bom, chegou rápido e bem embalado", "2018-01-01", "2018-01-02 00:00:00"),
        ("r2", "o2", 5, None, "produto muito bom chegou rápido e bem embalado!", "2018-01-01", "2018-01-02 00:00:00"),
        ("r3", "o3", 1, None, "nunca recebi meu pedido", "2018-01-01", "2018-01-02 00:00:00"),
        ("r4", "o4", 5, None, "  PRODUTO MUITO BOM, chegou rápido e bem embalado ", "2018-01-01", "2018-01-02 00:00:00"),
    ]
    from strata.sources.feeds import feed
    folder = str(tmp_path)
    spark.createDataFrame(rows, feed("order_reviews").schema).write.parquet(
        os.path.join(folder, "order_reviews_raw.parquet"))
    got = {r.review_id: r.group for r in reviews.review_near_duplicates(spark, folder).collect()}
    assert set(got) == {"r1", "r2", "r4"}
    assert got["r1"] == got["r2"] == got["r4"]
