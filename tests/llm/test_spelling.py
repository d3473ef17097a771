"""Near words and their forms against a comparison of all pairs; the words are made up."""

import random

import pytest

from ledgerflow.llm.spelling import count_words, group_spellings, near_words


def _vocabulary():
    rng, words = random.Random(2), set()
    for _ in range(250):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(7, 11)))
        at = rng.randrange(len(word))
        words |= {word, word[:at] + rng.choice("abcz") + word[at:], word[:at] + rng.choice("abcz") + word[at + 1:]}
    words |= {"x" * 400, "x" * 401, "x" * 200 + "y" + "x" * 200, "x" * 300 + "y" + "x" * 99}
    return {word: rng.choice([2, 3, 20, 21, 30, 200, 2000]) for word in sorted(words)}


def _near(a, b):
    a, b = sorted((a, b), key=len, reverse=True)
    if a == b or len(a) > len(b) + 1:
        return False
    i = 0
    while i < len(b) and a[i] == b[i]:
        i += 1
    return a[i + 1:] == b[i + (len(a) == len(b)):]


COUNTS = _vocabulary()
NEAR = {(a, b) for a in COUNTS for b in COUNTS if _near(a, b)}


@pytest.fixture(scope="module")
def words(spark):
    return spark.createDataFrame([(word, n, None) for word, n in COUNTS.items()], "word string, n long, near string")


@pytest.mark.parametrize("cells", [1 << 20, 500])
def test_every_near_pair_is_found_once_each_way(words, cells):
    found = [(row.word, row.near) for row in near_words(words, cells).collect()]
    assert len(found) == len(NEAR) and set(found) == NEAR


def test_words_take_the_form_of_their_most_frequent_near_word(words):
    def form(word):
        best = min(((-COUNTS[b], b) for a, b in NEAR if a == word), default=(0, None))
        return best[1] if -best[0] >= 10 * COUNTS[word] else None

    rows = group_spellings(words).collect()
    assert len(rows) == len(COUNTS)
    for row in rows:
        root = row.word
        while form(root):
            root = form(root)
        assert (row.form, row.root, row.form_n) == (form(row.word), root, COUNTS.get(form(row.word)))
        assert row.n_near == sum(a == row.word for a, _ in NEAR)


def test_counted_words_are_long_latin_and_repeated(spark):
    texts = [None, "", "Lettres LETTRES lettres7 ÉCOLIERS École", "éCOLIERS ÉCOLIERS", "once-only seventh", "Écoliers"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row.word: row.n for row in count_words(docs).collect()} == {"lettres": 3, "Écoliers": 3}
    assert group_spellings(count_words(docs.limit(0))).count() == 0
