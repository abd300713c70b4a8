"""Measures that the passenger models write beside their predictions."""

import pytest

from tabspark.operators.models import logistic_regression


def test_two_class_softmax_refuses_a_third_class(spark):
    rows = spark.createDataFrame([(0, 1.0), (1, 2.0), (2, 3.0)], "label int, x double")
    with pytest.raises(ValueError):
        logistic_regression(rows, "label", ["x"], family="multinomial")
