from __future__ import annotations

import numpy as np
from hypothesis import given, settings, strategies as st

from meterflow.llm.fm_index import END, FMIndex, expand, suffix_order

TEXTS = st.lists(st.lists(st.integers(1, 4), max_size=30), min_size=1, max_size=8)


def _closed(texts: list[list[int]]) -> np.ndarray:
    return np.array([s for text in texts for s in [*text, END]], dtype=np.int64)


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_suffix_order_equals_sorting_the_suffixes(texts):
    symbols = _closed(texts)
    keyed = [(0, i) if s == END else (1, s) for i, s in enumerate(symbols)]
    assert suffix_order(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: keyed[i:])


@settings(max_examples=150, deadline=None)
@given(TEXTS, st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4), min_size=1, max_size=6))
def test_search_and_locate_find_every_occurrence(texts, phrases):
    symbols = _closed(texts)
    index = FMIndex(symbols, n_symbols=6, sample_every=3)
    index.drop_order()
    lengths = np.array([len(p) for p in phrases])
    rows = np.array([p + [0] * (4 - len(p)) for p in phrases])
    found, which = expand(*index.search(rows, lengths))
    got = sorted(zip(which.tolist(), index.locate(found).tolist()))
    listed = symbols.tolist()
    assert got == sorted(
        (k, i) for k, p in enumerate(phrases) for i in range(len(listed)) if listed[i : i + len(p)] == p
    )


def test_rows_that_start_like_the_one_above():
    rng = np.random.default_rng(4)
    symbols = np.append(rng.integers(0, 3, 400), 0)
    index = FMIndex(symbols, n_symbols=3)
    starts = [tuple(symbols[at : at + 4]) for at in index.order]
    want = [i > 0 and 0 not in start and len(start) == 4 and start == starts[i - 1] for i, start in enumerate(starts)]
    assert index.starts_like_previous(symbols, 4).tolist() == want and any(want)
