import numpy as np
import pytest

from tabwright.operators.neighbours import distances


def test_sum_weights_within_radii_is_exact_for_large_block_without_sorting(monkeypatch):
    def read_only_squared_strips(*args):
        for batch, squared_distances in original_squared_strips(*args):
            squared_distances.flags.writeable = False
            yield batch, squared_distances

    rng = np.random.default_rng(31)
    original_squared_strips = distances.squared_strips
    corpus = rng.integers(9, size=(7_000, 3)) * 1.0
    weights = rng.integers(1, 3, 7_000)
    queries = corpus[:20] + [4, 0, 0]
    radii = rng.integers(-1, 15, (20, 12)) - 1e-9
    within_radius = (
        np.linalg.norm(queries[:, None] - corpus, axis=2)[:, None] < radii[:, :, None]
    )
    monkeypatch.setattr(distances, "squared_strips", read_only_squared_strips)
    totals = distances.sum_weights_within_radii(queries, corpus, weights, radii)
    np.testing.assert_array_equal(totals, within_radius @ weights)


@pytest.mark.parametrize("offset", [0.0, 1e9])
def test_find_nearest_scans_distances_once(monkeypatch, offset):
    def spy_where(mask):
        mask_sizes.append(mask.size)
        return original_where(mask)

    rng = np.random.default_rng(41)
    original_where = distances._where
    mask_sizes = []
    corpus = rng.integers(6, size=(400, 3)) * 1.0
    corpus[:100] += offset
    queries = corpus[70:130]
    radii = rng.choice([0, 1, 2, np.inf], 60)
    distance_matrix = np.linalg.norm(queries[:, None] - corpus, axis=2)
    expected_mask = (
        distance_matrix
        <= np.minimum(radii, np.sort(distance_matrix)[:, 4])[:, None] + 1e-9
    )
    monkeypatch.setattr(distances, "_where", spy_where)
    actual = distances.find_nearest(queries, corpus, radii, 5, 1e-9)
    np.testing.assert_array_equal(
        actual, [*np.nonzero(expected_mask), distance_matrix[expected_mask]]
    )
    assert sum(mask_sizes) == distance_matrix.size
