"""How near-duplicates are found among texts, over random made-up shingles."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from flightdeck.llm import near_dedup
from flightdeck.llm.words import mix


def _random(seed: int, size: int, kinds: int = 1 << 40) -> np.ndarray:
    return mix(np.random.default_rng(seed).integers(0, kinds, size))


def test_texts_with_scattered_edits_need_no_search(monkeypatch):
    def search(*_):
        raise AssertionError("the order of the common shingles was searched")

    monkeypatch.setattr(near_dedup, "common_in_order", search)
    text = _random(1, 1000)
    edited, other = text.copy(), text.copy()
    edited[::20], other[::5] = _random(2, 50), _random(3, 200)
    assert near_dedup.aligned(text, edited) and near_dedup.aligned(text, np.delete(edited, slice(7, 1000, 50)))
    assert not near_dedup.aligned(text, other) and not near_dedup.aligned(text, _random(4, 1000))
    assert near_dedup.aligned(text, text) and not near_dedup.aligned(text, text[:0])


@pytest.mark.parametrize("low_draws", [near_dedup.LOW_DRAWS, 1])
def test_sketches_take_the_smallest_draws(monkeypatch, low_draws):
    monkeypatch.setattr(near_dedup, "LOW_DRAWS", low_draws)
    texts = [_random(5, 300), _random(6, 40, kinds=4), _random(7, 0), _random(8, 3), _random(9, 2), _random(10, 90)]
    found = near_dedup.order_sketches(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    for text, sketches in zip(texts, found, strict=True):
        if len(text) >= near_dedup.PICKS:
            times = np.array([np.sum(text[:k] == x) for k, x in enumerate(text)], dtype=np.uint64)
            labelled = mix(text + times * near_dedup._STEP)
            for k, sketch in enumerate(sketches):
                wanted = np.full(1, k, dtype=np.uint64)
                for place in np.sort(np.argsort(mix(labelled + near_dedup._SEEDS[k]))[:near_dedup.PICKS]):
                    wanted = mix(wanted * near_dedup._STEP + labelled[place])
                assert sketch == wanted[0]
    assert not found[2].any() and found[4].all()


def test_strays_are_linked_to_all_components_near_them():
    base, block = _random(11, 200), []
    for k in range(12):
        own = np.concatenate([base[:100], _random(20 + k // 3, 100)]) if k % 4 else np.repeat(base[:40], 1 + k // 4)
        own[k] = k
        block.append(near_dedup._Text(b"%d" % k, b"%d" % (k // 2), k % 2 == 0, own))
    strays, others = ([x for x in block if x.stray is side] for side in (True, False))
    near = {frozenset((x.component, y.component)) for x, y in itertools.product(strays, others)
            if x.component != y.component and near_dedup.aligned(x.shingles, y.shingles)}
    of = {x.key: x.component for x in block}
    links = list(near_dedup._links(block))
    assert near and {frozenset((of[a], of[b])) for a, b in links} == near and len(links) == len(near)
    assert not list(near_dedup._links(strays)) and not list(near_dedup._links([]))
