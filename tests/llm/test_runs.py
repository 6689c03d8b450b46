import random

import numpy as np
import pytest

from keelson.llm.queries import run_report
from keelson.llm.runs import collapse_runs, find_runs, sorted_suffixes


def every_run(words, min_length=24, min_copies=3):
    """Try every period at every place."""
    found = {}
    for period in range(1, len(words) // min_copies + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(min_length, min_copies * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def numbered(words):
    return np.array([*words, -1])


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_match_every_period_at_every_place(letters):
    draw = random.Random(letters)
    for _ in range(150):
        words = []
        while len(words) < 90:
            part = draw.choices(range(letters), k=draw.randint(1, 9))
            words += (part * draw.randint(1, 8))[:draw.randint(1, 40)]
        for limits in ((24, 3), (6, 3), (4, 2)):
            assert find_runs(numbered(words), *limits) == every_run(words, *limits)


def test_suffixes_are_sorted():
    words = numbered(random.Random(5).choices(range(2), k=200)).tolist()
    order, common = sorted_suffixes(np.array(words))
    suffixes = [words[k:] for k in order]
    assert suffixes == sorted(suffixes)
    for before, here, shared in zip(suffixes, suffixes[1:], common[1:]):
        assert before[:shared] == here[:shared] and before[shared] != here[shared]


def test_runs_are_cut_to_one_copy(documents):
    texts = ["one " + "so it goes\n" * 20 + "two", "no  run here", None, "", "a b " * 11, "a b " * 12]
    rows = collapse_runs(documents(texts)).orderBy("doc_id").collect()
    assert [r["collapsed"] for r in rows] == ["one so it goes two", "no run here", "", "", ("a b " * 11).strip(), "a b"]
    assert [[tuple(run) for run in r["runs"]] for r in rows] == [[(1, 60, 3)], [], [], [], [], [(0, 24, 2)]]


def test_report_names_the_run_with_the_most_copies(documents):
    texts = ["x y z " * 9 + "and " + "p q " * 20 + "end " + "q p " * 20, "nothing", None]
    first, *others = run_report(documents(texts)).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (3, 28, 40, 2, 20_000)
    assert all(tuple(r)[1:6] == (0, None, None, None, None) and r["runs_sha256"] and r["collapsed_sha256"] for r in others)


def test_odd_tables(odd_documents):
    rows = {r["doc_id"]: r for r in run_report(odd_documents).collect()}
    assert len(rows) == odd_documents.count()
    if rows:
        assert (rows[6]["n_runs"], rows[6]["length"], rows[6]["period"]) == (1, 60_000, 1)
