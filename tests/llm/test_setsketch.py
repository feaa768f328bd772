import numpy as np
import pytest

from planledger.llm.setsketch import JointLikelihood, SetSketch, merge
from planledger.llm.shingles import shingle_hashes, shingle_set

SKETCH = SetSketch()


def sketched_pairs(
    common: int, only_left: int, only_right: int, pairs: int = 400
) -> list[np.ndarray]:
    members = np.random.default_rng(1).integers(
        2**64, size=(pairs, only_left + common + only_right), dtype=np.uint64
    )
    sides = members[:, : only_left + common], members[:, only_left:]
    return [np.stack([SKETCH.registers(hashes) for hashes in side]) for side in sides]


def test_merged_sketches_equal_sketch_of_union():
    members = np.random.default_rng(1).integers(2**64, size=5000, dtype=np.uint64)
    assert (
        merge(SKETCH.registers(members[:3000]), SKETCH.registers(members[700:]))
        == SKETCH.registers(members)
    ).all()
    assert (
        merge(SKETCH.registers(members[:0]), SKETCH.registers(members))
        == SKETCH.registers(members)
    ).all()


def test_band_collision_rate_is_consistent_with_independent_registers():
    left, right = sketched_pairs(80, 10, 10, pairs=3000)
    collisions = (
        (left == right).reshape(len(left), SKETCH.bands, -1).all(axis=2).sum(axis=1)
    )
    collision_prob = 0.8**SKETCH.band_width
    assert collisions.mean() == pytest.approx(SKETCH.bands * collision_prob, rel=0.02)
    assert collisions.var() == pytest.approx(
        SKETCH.bands * collision_prob * (1 - collision_prob), rel=0.1
    )
    assert collisions.min() > 0


@pytest.mark.parametrize(
    "sizes", [(80, 10, 10), (4, 1, 0), (300, 0, 700), (0, 50, 50), (9, 0, 0)]
)
def test_joint_estimator_is_unbiased_and_no_worse_than_register_match_rate(sizes):
    common, only_left, only_right = sizes
    left, right = sketched_pairs(*sizes)
    cardinalities = (
        np.full(len(left), common + exclusive) for exclusive in (only_left, only_right)
    )
    errors = JointLikelihood(left, right, *cardinalities).most_likely() - common / sum(
        sizes
    )
    assert abs(errors.mean()) < 0.005
    assert errors.std() <= 1.02 * (left == right).mean(axis=1).std() + 1e-4


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (b"", set()),
        (b" \t\x0b\x0c\r\n", set()),
        (b"One", {(b"one",)}),
        (b"a B\ta  b", {(b"a", b"b"), (b"b", b"a")}),
        ("É\u00a0x \x1c".encode(), {("É\u00a0x".encode(), b"\x1c")}),
    ],
)
def test_shingling_normalises_only_ascii_case_and_whitespace(text, expected):
    assert shingle_set(text, 2) == expected
    assert len(shingle_hashes(text, 2)) == len(expected)
