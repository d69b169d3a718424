"""Hard negatives, whitening and token files against plain versions, on small made-up rows."""

import itertools
import json
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from strata.llm import hilbert, negatives, tokens, whitening
from strata.llm.vectors import on_grid, usable

ROWS = "id bigint, label bigint, vector array<bigint>"


@pytest.mark.parametrize("dims,bits", [(1, 3), (2, 4), (3, 2), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = [k.tobytes() for k in hilbert.positions(cells, bits)]
    ordered = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and (np.abs(np.diff(ordered, axis=0)).sum(1) == 1).all()


def test_score_bounds_hold():
    rng = np.random.default_rng(3)
    rows, anchors = rng.integers(-9, 9, (50, 4)), rng.integers(-9, 9, (20, 4))
    least, most = negatives.score_bounds(anchors, rows.min(0), rows.max(0))
    scores = anchors @ rows.T
    assert (least <= scores.min(1)).all() and (most >= scores.max(1)).all()


def expected_negatives(rows, every, positives=5, count=3, low=50, high=95):
    out = set()
    for a, label, x in rows:
        if a % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, v)), i, l) for i, l, v in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            fit = [r for r in scored if r[2] != label and low * -s <= 100 * -r[0] <= high * -s]
            out |= {(a, p, n, r[1], -s, -r[0]) for n, r in enumerate(fit[:count], 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    """Several blocks, slabs and bins, with many ties and one label holding a third of the rows."""
    monkeypatch.setattr(negatives, "SLAB", 8)
    monkeypatch.setattr(negatives, "BLOCKS_PER_BIN", 1)
    rng = np.random.default_rng(5)
    rows = [(i, int(max(0, rng.integers(-2, 5))), [int(x) for x in rng.integers(-6, 7, 3)]) for i in range(2300)]
    odd = [(None, 1, [1, 1, 1]), (9001, None, [1, 1, 1]), (9002, 1, None)] + rows[:40]
    df = spark.createDataFrame(rows + odd, ROWS).withColumn("rank", F.lit("x")).withColumn("block", F.lit(0))
    got = [tuple(r) for r in negatives.hard_negatives(df, F.col("id") % 100 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_negatives(rows, 100)


def test_hard_negatives_of_few_rows(spark):
    rows = [(0, 1, [4, 0]), (1, 1, [4, 2]), (2, 2, [3]), (3, 2, [0, 0]), (4, 3, [-4, 1])]
    filled = [(i, l, v + [0] * (2 - len(v))) for i, l, v in rows]
    df = spark.createDataFrame(rows, ROWS)
    assert {tuple(r) for r in negatives.hard_negatives(df, F.col("id") >= 0).collect()} == expected_negatives(filled, 1)
    assert negatives.hard_negatives(df.where("id < 0"), F.col("id") >= 0).collect() == []


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_equals_numpy(spark, by_count, monkeypatch):
    monkeypatch.setattr(whitening, "LEAST_PIECE", 10)
    monkeypatch.setattr(whitening, "PIECE_SHARE", 0)
    rng = np.random.default_rng(8)
    x = rng.integers(-40, 40, (60, 4)) * [1, 2, 3, 5] + 1_000_000
    x = np.concatenate([x, np.repeat(x[:1], 30, 0)])  # one vector holds a third of all rows
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(900, None)], "id bigint, vector array<bigint>")
    got = whitening.whiten(df.withColumn("weight", F.lit("x")), 3, by_count).toPandas()
    fit = x if by_count else np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    variance, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    variance, axes = variance[::-1], axes[:, ::-1]
    want = (x - fit.mean(0)) @ axes[:, :3] / np.sqrt(variance[:3])
    table = got.pivot(index="id", columns="component", values="whitened").to_numpy()
    assert len(got) == 3 * len(x) and np.allclose(np.abs(table), np.abs(want), atol=1e-9)
    first = got[got.component == 1].sort_values("id")
    assert first.deviation.tolist() == ((x * len(fit) - fit.sum(0)) ** 2).sum(1).tolist()
    assert set(got.n) == {len(fit)} and got.identity_error.max() < 1e-9
    assert np.allclose(got.drop_duplicates("component").sort_values("component").explained, variance[:3] / variance.sum())


def test_whitening_leaves_out_constant_components(spark):
    line = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(5)], "id bigint, vector array<bigint>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
    assert whitening.whiten(line.where("id = 1")).collect() == [] and whitening.whiten(line.where("id < 0")).collect() == []


def test_usable_vectors_and_their_grid(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [math.nan]), (5, [math.inf]), (6, [-math.inf]), (7, [])]
    df = spark.createDataFrame(rows, "id int, v array<float>").where(usable("v"))
    assert {r.id: r.x for r in df.select("id", on_grid("v", 64, 10).alias("x")).collect()} == {1: [42, 9], 7: []}


@pytest.fixture(scope="module")
def words_file(tmp_path_factory):
    """A tokenizer of three words, made up for the test, with ids of different size."""
    path = tmp_path_factory.mktemp("tokenizer") / "words.json"
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "red": 300, "fox": 70_000, "ran": 4_000_000_000}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(path))
    return str(path)


IDS = {"red": 300, "fox": 70_000, "ran": 4_000_000_000}


@pytest.mark.parametrize("bits", [1, 8])
def test_token_files_read_back_as_written(spark, words_file, tmp_path, bits):
    texts = ["red fox ran", "", None, "fox  café", "red " * 150_000] + [f"fox{' ran' * (i % 7)}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("part", F.lit("x"))
    tokens.write_tokens(docs.repartition(5), str(tmp_path / "t"), words_file, plane_bits=bits)
    start, got = 0, tokens.read_tokens(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for row, text in zip(got, texts):
        want = [IDS.get(w, 0) for w in (text or "").split()] + [2]
        assert (row.start, row.n_tokens) == (start, len(want)) and np.frombuffer(row.ids, "<u4").tolist() == want
        start += len(want)


def test_words_are_tokenized_as_in_their_text():
    """Merges over spaces, made up for the test, show any difference at a cut."""
    merges = [("Ġ", "Ġ"), ("Ġ", "r"), ("ĠĠ", "r"), ("e", "d"), ("Ċ", "Ġ"), ("d", "Ġ"), ("!", "Ġ")]
    vocabulary = {t: i for i, t in enumerate([*sorted(pre_tokenizers.ByteLevel.alphabet()), *("".join(m) for m in merges)])}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens(["<end>"])
    definition = tokenizer.to_str()
    assert tokens.words_stand_alone(json.loads(definition))
    pieces = ["red", " ", "  ", " r", "\n", "\t ", "\u00a0", " \u00a0", "\u3000 red", "!", "'s", " 's", "7", "é", " é", "<end>", "\x00", "東", ".", "d,"]
    texts = ["", None, *("".join(p) for p in itertools.product(pieces, repeat=3))]
    got = list(tokens.encode(pa.array(texts), definition, 2))
    assert [g.tolist() for g in got] == [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


def test_token_files_of_odd_tables(spark, words_file, tmp_path):
    docs = spark.createDataFrame([("b", "red"), (None, "fox"), ("b", "red"), ("a", "ran red")], "name string, body string")
    tokens.write_tokens(docs, str(tmp_path / "t"), words_file, key="name", text="body")
    got = tokens.read_tokens(spark, str(tmp_path / "t"), "name").orderBy("start").collect()
    assert [(r.name, r.start, r.n_tokens) for r in got] == [(None, 0, 2), ("a", 2, 3), ("b", 5, 2), ("b", 7, 2)]
    tokens.write_tokens(docs.where("false"), str(tmp_path / "e"), words_file, key="name", text="body")
    assert tokens.read_tokens(spark, str(tmp_path / "e"), "name").collect() == []
