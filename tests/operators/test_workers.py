"""Tests for garbage collection in Python workers between short tree-model tasks."""

import gc

import numpy as np

from tabwright.operators.classifiers.growing.bins import Bins


def test_workers_exclude_imported_modules_from_gc_scans(spark):
    def gc_scans_numpy(_):
        Bins([[0.5]]).locate(np.zeros((1, 1)))
        return any(obj is np for obj in gc.get_objects())

    assert spark.sparkContext.parallelize([0], 1).map(gc_scans_numpy).collect() == [
        False
    ]
    assert gc_scans_numpy(0)
