"""Runs of repeated words against a search over all periods; the word sequences are made up."""

import random

import numpy as np

from ledgerflow.llm.periodic_runs import collapse_runs, find_runs


def _runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - i >= max(6, 4 * period):
                found.setdefault((i, end + period - i), period)
            i = max(end, i + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def _sequence(rng):
    words = [rng.choice("abcde"[:rng.randint(1, 5)]) for _ in range(rng.randint(0, 90))]
    for _ in range(rng.randint(0, 3)):
        start, period = rng.randrange(len(words) + 1), rng.randint(1, 12)
        for i in range(start + period, min(len(words), start + period * rng.randint(3, 7) + rng.randint(0, 3))):
            words[i] = words[i - period]
    return words


def test_runs_are_those_of_a_search_over_all_periods():
    rng = random.Random(3)
    for _ in range(3000):
        words = _sequence(rng)
        start, length, period = find_runs(np.array([ord(word) for word in words], np.uint64))
        assert list(zip(start.tolist(), period.tolist(), length.tolist())) == _runs(words)


def test_texts_keep_one_period_of_each_run(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "one", "no " * 5, "no\t" * 6, "a b " * 300_000, *[" \n".join(_sequence(rng)) for _ in range(300)]]
    rows = [(i, text, 1) for i, text in enumerate([*texts, texts[6]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    found = {row.doc_id: row for row in collapse_runs(docs).collect()}
    assert len(found) == len(rows)
    assert found[6].collapsed == "a b" and found[6] [1:] == found[len(texts)][1:]
    for i, text, _ in rows[:6] + rows[7:-1]:
        words = (text or "").split()
        runs = _runs(words)
        gone = {place for start, period, length in runs for place in range(start + period, start + length)}
        assert found[i].n_words == len(words)
        assert [(run.start, run.period, run.length) for run in found[i].runs] == runs
        assert found[i].collapsed == " ".join(word for at, word in enumerate(words) if at not in gone)
    assert collapse_runs(docs.limit(0)).count() == 0
