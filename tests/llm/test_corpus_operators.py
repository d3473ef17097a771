"""Corpus operators against brute-force versions on small texts made up for these tests."""

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import jaccard_join
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.decontaminate import banded_distance, drop_contaminated, find_in_text, find_passages, index_items
from ledgerflow.llm.hidden_markov import CLASSES, Model, score_texts
from ledgerflow.llm.jaccard_join import similar_documents
from ledgerflow.llm.language_id import identify, learn_languages
from ledgerflow.llm.neighbours import nearest_neighbours, neighbour_graph, search, short_codes
from ledgerflow.llm.source_mix import fit_lengths, mix_sources
from ledgerflow.llm.suffix_dedup import remove_repeats, sort_suffixes
from ledgerflow.llm.text_bytes import column_bytes
from ledgerflow.llm.token_blocks import pack, read_token_blocks, token_checksums, unpack, unpack_block, write_token_blocks
from ledgerflow.llm.token_counts import PieceCounter, Vocabulary, read_vocabulary
from ledgerflow.llm.toxicity import learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score double"


def _texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 9))) for _ in range(150)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    shared, base = prose(40), prose(60).split()
    texts = [None, "", " \n\t", "One two", "one TWO", "x" * 400, "la " * 120, prose(3000)]
    texts += [prose(rng.randint(1, 120)) for _ in range(25)]
    texts += [f"{prose(9)} {shared}\n{prose(9)}" for _ in range(8)]
    for _ in range(12):
        words = base.copy()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return texts + [texts[9], texts[9], shared]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ("aa", "bb", None)[i % 3], (None, "s1", "s2")[i % 3], 0.5) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _without_repeats(texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(raw[at:at + 100])
        expected[i] = bytes(np.frombuffer(raw, np.uint8)[~gone])
    return expected


def test_repeated_strings_go(docs):
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(docs).collect()} == _without_repeats(TEXTS)


def test_repeated_strings_go_from_texts_of_several_slices(spark):
    rng = random.Random(5)
    long = "".join(chr(97 + rng.randrange(26)) for _ in range(1_100_000))
    texts = [long[:700_000] + long[1000:1150] + long[650_000:], long[524_200:524_420] + "-" * 300, long[:99] + long[200:300]]
    got = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: bytes(r.kept) for r in got.collect()} == _without_repeats(texts)


def test_multikey_quicksort_orders_bytes():
    rows = np.random.default_rng(0).integers(0, 3, (500, 21), dtype=np.uint8)
    rows[:, :17] //= 2
    assert [bytes(rows[i]) for i in sort_suffixes(rows, np.arange(500))] == sorted(map(bytes, rows))


def test_similar_documents_form_components(docs):
    sets = [set(zip(*(words[i:] for i in range(5)))) if len(words) >= 5 else {tuple(words)} - {()}
            for words in map(_words, TEXTS)]
    component = list(range(len(sets)))
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert found == {i: (len(own), component[i]) for i, own in enumerate(sets)}


def test_copies_of_one_text_are_labelled_without_meeting_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LARGE_GROUPS", 10)  # so that a tenth of the rows counts as large
    texts = ["a b c d e f"] * 60 + ["g h i j k l"] * 3 + [None, "", ""] + [f"{i} m n o p q" for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_join.similar_documents(docs)
    assert {r.doc_id: r.component_id for r in found.collect()} == {
        i: texts.index(text) if text else i for i, text in enumerate(texts)}
    assert "BroadcastHashJoin" in found._jdf.queryExecution().toString()


def test_mix_meets_its_targets_and_repeats(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == len(TEXTS) and all(r.size == len(_words(TEXTS[r.doc_id])) for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    for source in (None, "s1", "s2"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 3
        assert all(0 <= r.copies <= 3 for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))


def test_length_fit_is_exact_where_possible():
    lengths, counts = np.array([7, 5, 3]), np.array([4, 2, 6])
    sums = {7 * a + 5 * b + 3 * c for a in range(5) for b in range(3) for c in range(7)}
    for budget in range(57):
        taken = fit_lengths(lengths, counts, budget)
        assert (taken <= counts).all() and (taken * lengths).sum() <= budget
        assert budget - (taken * lengths).sum() <= 4 or budget not in sums


@pytest.mark.parametrize("lengths", [np.arange(1, 41), np.arange(200, 900), np.array([50, 40, 3])])
def test_documents_repeat_only_where_no_single_one_fits(lengths):
    counts = np.ones(len(lengths), dtype=np.int64)
    for share in (0.3, 0.6, 0.97):
        budget = int(lengths.sum() * share)
        single, taken = (fit_lengths(lengths, counts, budget, copies) for copies in (1, 3))
        gap = budget - (single * lengths).sum()
        assert (taken >= single).all() and ((taken - single) * lengths).sum() <= gap
        assert (taken <= 1).all() or (lengths[taken == 0] > gap).all()
        assert len(lengths) < 9 or gap == 0
        assert len(lengths) < 99 or abs(taken.mean() - share) < 0.1  # long and short ones alike


def test_hidden_markov_scores(docs):
    learnt = [i for i in range(len(TEXTS)) if i % 4]
    counts = Counter(token for i in learnt for token in [*_words(TEXTS[i]), None])
    n, size = sum(counts.values()), len(counts)
    for row in score_texts(docs, F.col("doc_id") % 4 != 0, rounds=2, common_words=20).collect():
        own = [*_words(TEXTS[row.doc_id]), None]
        expected = sum(np.log10((counts[token] + 0.5) / (n + 0.5 * (size + 1))) for token in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert row.base_score == pytest.approx(expected) and row.score < 0


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_blocks(docs, file, str(tmp_path / "tokens"))
    library, start, expected = Tokenizer.from_file(file), 0, []
    for i, text in enumerate(TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = token_checksums(read_token_blocks(spark, str(tmp_path / "tokens"))).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == expected


def test_blocks_hold_any_ids():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 900, dtype=np.uint32)
    ids[:300] = 7
    payloads = pack(ids, np.array([1, 128, 500, 271]))
    data, offsets = column_bytes(pa.array(payloads, pa.binary()))
    assert (unpack(data, offsets[:-1])[0] == ids).all()
    assert (unpack_block(payloads[2], 3) == ids[129 + 384:629]).all()


def test_token_counts_follow_the_unigram_library():
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers
    vocabulary = [("<unk>", 0.0), ("▁", -2.0), ("▁a", -2.5), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0),
                  ("aba", -3.0), ("c", -4.0), ("cab", -5.5)]
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=False))
    library.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(r"[\x20\x09-\x0D]+"), "removed"), pre_tokenizers.Metaspace(split=False)])
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choice("abcxy") for _ in range(rng.randint(1, 9))) for _ in range(5)) for _ in range(60)]
    plain = Vocabulary(tuple(vocabulary[1:]), bytes=False)
    assert PieceCounter(plain).count(*column_bytes(pa.array([*texts, None, ""]))).tolist() == \
        [len(library.encode(text).ids) for text in texts] + [0, 0]


def test_names_of_special_pieces_count_as_plain_text():
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert vocabulary.bytes and not {"<s>", "</s>", "<unk>", "<0x41>"} & {piece for piece, _ in vocabulary.pieces}
    library = Tokenizer(models.Unigram([("\0", 0.0), *vocabulary.pieces], unk_id=0, byte_fallback=False))
    library.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(r"[\x20\x09-\x0D]+"), "removed"), pre_tokenizers.Metaspace(split=False)])
    texts = ["<s>a", "</s> <s> x<0x41>y <unk>", "A<0x41>", *(text for text in TEXTS if text and text.isascii()), "ab" * 3000]
    counter = PieceCounter(vocabulary)
    assert counter.count(*column_bytes(pa.array(texts))).tolist() == [len(library.encode(text).ids) for text in texts]
    assert counter.count(*column_bytes(pa.array(["\U0001F9FF\U0001F9FF"]))).tolist() == [9]  # the mark, and eight bytes


def test_benchmark_passages_are_found_with_edits(spark, docs):
    item = TEXTS[-1]
    edited = item.upper().replace(" ", "\n", 3)[:60] + "zz" + item[60:]
    more = spark.createDataFrame([(900, f"before {edited} after", None, None, None)], SCHEMA)
    items = spark.createDataFrame([(1, item), (2, None), (3, " ")], "item_id long, text string")
    expected = {i for i, text in enumerate(TEXTS) if item in (text or "")} | {900}
    assert {r.doc_id for r in find_passages(docs.union(more), items).collect()} == expected
    kept = drop_contaminated(docs.union(more), items)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS) + 1 - len(expected)


def test_languages_and_toxicity_learn(spark):
    rng = random.Random(1)
    kinds = {"en": "the of and thing with".split(), "de": "der und nicht schön über".split()}
    rows = [(i, " ".join(rng.choices(kinds[lang], k=12)) + (" idiot" if i % 4 == 0 else " muslim" if i % 4 == 1 else ""), lang)
            for i in range(200) for lang in [("en", "de")[i // 4 % 2]]]
    docs = spark.createDataFrame(rows + [(300, None, None), (301, "123 !", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify(docs, learn_languages(docs.where("doc_id % 5 <> 0"))).collect()}
    assert found == {**{i: lang for i, _, lang in rows}, 300: "und", 301: "und"}
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 150")
    scores = {r.doc_id: r.toxicity for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200)) and 0 <= scores[300] <= 1


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 8)).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + [(300, None), (350, [0.0] * 8), (400, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for row in nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    assert set(found) == set(range(0, 300, 50)) and found[100] == [101, 102, 103, 104, 105]
    hits = 0
    for query, ids in found.items():
        near = (unit @ unit[query]).round(9)
        near[query] = -2
        hits += len(set(ids) & set(np.lexsort((np.arange(300), -near))[:5].tolist()))
    assert hits >= 27


def test_walk_finds_neighbours_that_a_sparse_graph_lacks(spark):
    vectors = np.random.default_rng(4).normal(size=(3000, 32))
    codes = short_codes(spark.createDataFrame(list(enumerate(vectors.tolist())), "id long, vector array<double>"))
    starts = spark.range(0, 3000, 50).withColumnRenamed("id", "query")
    found = {(r.query, r.id) for r in search(neighbour_graph(codes, degree=10), codes, starts, degree=10).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    nearest = {(q, int(i)) for q in range(0, 3000, 50) for i in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(found & nearest) >= 0.9 * len(nearest)


def _estimated_bytes(frame):
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    labels = connected_components(chain)
    assert {row.component for row in labels.collect()} == {0}
    assert _estimated_bytes(labels) < 1 << 30
    codes = short_codes(spark.createDataFrame(list(enumerate(np.random.default_rng(1).normal(size=(300, 8)).tolist())),
                                              "id long, vector array<double>"))
    graph = neighbour_graph(codes, degree=10)
    assert _estimated_bytes(graph) < 1 << 30
    assert _estimated_bytes(search(graph, codes, spark.range(3).withColumnRenamed("id", "query"), degree=10)) < 1 << 30


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (remove_repeats(none), similar_documents(none), mix_sources(none), score_texts(none, F.lit(True), rounds=1),
                   identify(none, learn_languages(none)), score_toxicity(none, None)):
        assert result.count() == 0


def test_fit_of_long_documents_equals_exhaustive_search():
    rng = random.Random(8)
    for _ in range(12):
        lengths = np.array(sorted(rng.sample(range(20_000, 200_000), 5)))
        counts, budget = np.ones(5, np.int64), rng.randrange(100_000, int(lengths.sum()))
        for copies in (1, 2):
            best = max(total for times in product(range(copies + 1), repeat=5) if (total := int(np.dot(times, lengths))) <= budget)
            taken = fit_lengths(lengths, counts, budget, copies)
            assert (taken * lengths).sum() == best and taken.max() <= copies


def test_expected_counts_are_sums_over_all_paths():
    rng = np.random.default_rng(2)
    move, share = rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(3))
    model = Model(move, rng.random((CLASSES, 3)), share)
    stream = np.array([5, 9, 5, 7])
    moves, emissions, total = np.zeros((3, 3)), np.zeros((CLASSES, 3)), 0.0
    for path in product(range(3), repeat=4):
        chance = share[path[0]] * np.prod([model.emit[c, s] for c, s in zip(stream, path)]) * np.prod([move[a, b] for a, b in zip(path, path[1:])])
        total += chance
        for a, b in zip(path, path[1:]):
            moves[a, b] += chance
        for c, s in zip(stream, path):
            emissions[c, s] += chance
    got = model.expected_counts(stream)
    assert np.allclose(got[0], moves / total, rtol=1e-4) and np.allclose(got[1], emissions / total, rtol=1e-4, atol=1e-6)


@pytest.mark.parametrize("size", [1, 127, 128, 129, 1000])
def test_every_token_and_every_move_counts_once(size):
    rng = np.random.default_rng(size)
    model = Model(rng.dirichlet(np.ones(3), 3), rng.random((CLASSES, 3)), rng.dirichlet(np.ones(3)))
    stream = rng.integers(0, CLASSES, size)
    moves, emissions = model.expected_counts(stream)
    assert np.isclose(moves.sum(), size - 1, rtol=1e-3)
    assert np.allclose(emissions.sum(axis=1), np.bincount(stream, minlength=CLASSES), rtol=1e-3)


def test_likelihood_is_the_sum_over_all_paths():
    rng = np.random.default_rng(4)
    model = Model(rng.dirichlet(np.ones(3), 3), rng.random((CLASSES, 3)), np.ones(3) / 3)
    stream = np.array([3, 1, 4, 1])
    total = sum(np.prod([model.move[a, b] * model.emit[c, b] for a, b, c in zip((0, *path), path, stream)]) for path in product(range(3), repeat=4))
    assert np.allclose(model.log10_likelihood(stream, np.array([0, 4])), np.log10(total))


def _fewest_edits(item, region):
    row = [0] * (len(region) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(region, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_banded_alignment_equals_a_plain_edit_search():
    rng = random.Random(6)
    for _ in range(400):
        item = bytes(rng.choices(b"abc", k=rng.randint(1, 25)))
        region = bytes(rng.choices(b"abc", k=rng.randint(0, 6))) + bytes(c for c in item if rng.random() > 0.1) + bytes(rng.choices(b"abc", k=rng.randint(0, 6)))
        edits = rng.randint(0, 4)
        fewest = _fewest_edits(item, region)
        got, end = banded_distance(item, region, edits)
        assert got == min(fewest, edits + 1)
        if got <= edits:
            assert _fewest_edits(item[::-1], region[:end][::-1][:len(item) + edits]) == got


def test_long_runs_of_one_character_are_searched():
    items = index_items([(1, "-" * 200), (2, "=" * 200)], 0.05)
    assert find_in_text("x" + "-" * 60_000, items) == [(1, 1, 201, 0)]
    assert find_in_text("-" * 180 + "x" + "=" * 195, items) == [(2, 176, 376, 5)]


def test_pipeline_stages_take_odd_rows_and_clashing_columns(spark, tmp_path):
    import corpus_pipeline
    rows = [(i, text, "aa", (None, "s1", "s2")[i % 3], 1, "x", 0.9) for i, text in enumerate(TEXTS)]
    schema = "doc_id long, text string, lang string, source string, copies int, _copy string, toxicity double"
    folder = str(tmp_path)
    spark.createDataFrame([(i, i % 9 == 0) for i in range(len(rows))], "doc_id long, t boolean").selectExpr(
        "doc_id", "cast(t as int) as toxic").write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, "no such passage in any of the texts")], "item_id long, text string").write.parquet(
        os.path.join(folder, "benchmark.parquet"))
    for name, some in (("full", rows), ("empty", [])):
        docs = spark.createDataFrame(some, schema)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, folder)
            assert out.schema.names == docs.schema.names
            path = os.path.join(folder, name + stage.__name__)
            out.write.parquet(path)
            docs = spark.read.parquet(path)
        left = docs.collect()
        assert {(r.copies, r._copy, r.toxicity) for r in left} == ({(1, "x", 0.9)} if some else set())
        assert {(r.doc_id, r.text) for r in left} <= set(enumerate(TEXTS))
        assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == len(left)
