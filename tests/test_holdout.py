import pytest
from stepfree.plans import features
from tests.support import plain_model
from tests.support.tables import assert_same_rows, assert_stratified, load, rows


def test_split_preserves_rows_and_label_proportions(spark, any_dir):
    split = rows(features.stratified_holdout_split(spark, any_dir))
    expected = plain_model.training_rows(load(any_dir, "violations"))
    assert_same_rows(
        [row[:2] for row in split], [(r["id"], plain_model.label(r)) for r in expected]
    )
    assert_stratified([row[1:] for row in split])
