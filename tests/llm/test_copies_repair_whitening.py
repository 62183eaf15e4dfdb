"""Exact copies, conversation repair and whitening against plain versions, on small made-up rows."""

import hashlib
import itertools
import random
import re
from pathlib import Path

import numpy as np
import pytest

from wardstat.llm import conversation_repair, exact_copies, whitening


@pytest.fixture(autouse=True)
def package_on_workers(spark):
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(whitening.__file__).parents[2])


# ---------------------------------------------------------------- exact copies

def plain_copies(rows):
    norm = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows}
    keep = {}
    for i, t in sorted(rows, key=lambda r: (-len(r[1] or ""), r[0])):
        keep.setdefault(norm[i], i)
    sizes = {n: list(norm.values()).count(n) for n in keep}
    return {(i, keep[n], sizes[n], keep[n] == i, hashlib.sha256(n.encode()).hexdigest()) for i, n in norm.items()}


def test_copies_match_a_plain_version(spark):
    texts = [None, "", " \n", "a b", "ab", "a\tb ", "A b", "é x", "é x", "\U0001f600 y", "\U0001f600y", "z" * 50_000, "z " * 50_000] + ["hot copy"] * 300
    rows = [(i * 7 - 40, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, keep_id string, n int").repartition(7)
    assert set(map(tuple, exact_copies.copies(docs).collect())) == plain_copies(rows)
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns and left.count() == len({r[1] for r in plain_copies(rows)})


def test_copies_of_rows_without_id_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    got = exact_copies.copies(spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b")], schema)).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted(map(tuple, got.collect()), key=str) == [(3, 3, 3, True), (3, 3, 3, True), (None, 3, 3, False), (None, None, 1, False)]
    assert exact_copies.copies(spark.createDataFrame([], schema)).count() == 0


# ---------------------------------------------------------------- conversation repair

def every_repair(rows, most_inserts):
    """The cheapest repair by trying all edits; a row is ``(role, text, fault)``."""
    best = None
    for audit in edits(len(rows), most_inserts):
        cost, out, left = 0, [], list(rows)
        for edit in audit:
            letter = "a" if out and out[-1][0][:1] == "u" else "u"
            role = {"u": "user", "a": "assistant"}[letter]
            if edit == "I":
                cost, out = cost + 5, out + [(role, "")]
                continue
            own, text, fault = left.pop(0)
            if edit == "D":
                cost += 2
                continue
            if fault in ("blank", "duplicate"):
                break
            cost += (fault == "truncated") * 5 + (edit == "R")
            out.append((role if edit == "R" else own, text))
        else:
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, out
    return best


def edits(rows, inserts):
    for places in itertools.product(range(3), repeat=rows + 1):
        if sum(places) <= inserts:
            for own in itertools.product("KRD", repeat=rows):
                yield "".join("I" * p + e for p, e in zip(places, own + ("",)))


def made_up_conversations(rng, n):
    """Invented turns with every kind of fault; no real chats."""
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why? ", "More."]
    return [(c, t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(texts))
            for c in range(n) for t in range(rng.randint(1, 4))]


@pytest.mark.parametrize("block", [2, 512])
def test_repairs_are_the_cheapest(block, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    conversation_repair.lightest.cache_clear()
    rows, conversations = made_up_conversations(random.Random(block), 60), {}
    for c, _, role, text in rows:
        own = conversations.setdefault(c, [])
        fault = "blank" if not text.strip() else "duplicate" if (role, text) in [r[:2] for r in own] else \
            "" if text.strip()[-1] in ".!?" else "truncated"
        own.append((role, text, fault))
    letters = {"blank": "-b", "duplicate": "-d", "truncated": "t", "": ""}
    for c, own in conversations.items():
        plan = conversation_repair._Plan(c)
        for turn, (role, _, fault) in enumerate(own):
            plan.add(turn, role[:1], letters[fault])
        assert plan.result()[-2:] == every_repair(own, 2)[:2]


def test_repaired_turns_follow_the_plan(spark):
    rows = made_up_conversations(random.Random(9), 25) + [(99, None, None, None), (100, 5, "user", "Hi."), (100, 2, "system", "Be kind."), (100, 9, "assistant", "Hello.")]
    df = spark.createDataFrame([r + ("x",) for r in rows], "conv_id long, turn int, role string, text string, audit string").repartition(3)
    plans, turns = conversation_repair.repair(df)
    plans, got = {p.conv_id: p for p in plans.collect()}, {}
    for t in turns.collect():
        assert t.position == len(got.setdefault(t.conv_id, []))
        got[t.conv_id].append((t.role, t.text))
    assert set(plans) == {r[0] for r in rows}
    for c, plan in plans.items():
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in got.get(c, [])))
        assert len(got.get(c, [])) == len(plan.audit) - plan.audit.count("D")
    assert (plans[100].gaps, plans[100].audit, plans[99].blank, plans[99].audit) == (5, "KKK", 1, "D")
    assert got[100] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello.")]
    sums = dict(map(tuple, conversation_repair.checksums(turns).collect()))
    assert sums == {c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in own).encode()).hexdigest() for c, own in got.items()}


def test_repair_of_a_long_conversation_and_of_no_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, t, "assistant" if t % 2 else "user", f"Turn {t}.") for t in range(3001)]
    plans, turns = conversation_repair.repair(spark.createDataFrame(rows, schema))
    assert plans.first()[-2:] == (2, "K" * 3000 + "D") and turns.count() == 3000
    plans, turns = conversation_repair.repair(spark.createDataFrame([], schema))
    assert plans.count() == turns.count() == conversation_repair.checksums(turns).count() == 0


# ---------------------------------------------------------------- whitening

@pytest.mark.parametrize("kind", ["plain", "graded", "equal", "low rank", "diagonal"])
def test_singular_values_and_vectors_match_numpy(kind):
    random = np.random.default_rng(2)
    a = random.standard_normal((24, 24))
    if kind == "graded":
        a = a * 10.0 ** -np.arange(24)
    if kind == "equal":
        a = np.linalg.qr(a)[0] * np.repeat([3, 2, 1], 8)
    if kind == "low rank":
        a = a[:, :5] @ random.standard_normal((5, 24))
    if kind == "diagonal":
        a = np.diag(np.arange(24.0))
    diagonal, upper, right = whitening.bidiagonal(a)
    squares, want = whitening.squared_singular_values(diagonal, upper), np.linalg.svd(a, compute_uv=False)
    assert np.allclose(np.sqrt(squares), want, rtol=1e-12, atol=1e-14 * want[0])
    top = squares[squares > 1e-20 * squares[0]][:5 if kind == "low rank" else 24]
    vectors = right @ whitening.right_vectors(diagonal, upper, top)
    assert np.abs(vectors.T @ vectors - np.eye(len(top))).max() < 1e-9
    assert np.abs(a.T @ (a @ vectors) - vectors * top).max() < 1e-9 * squares[0]


def test_whitening_matches_numpy(spark):
    rows = np.random.default_rng(4).standard_normal((500, 6)) @ np.diag([5, 4, 3, 2, 1, 0]) + 1e6
    df = spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)] + [(900, [1.0, 2.0], "short")], "vec_id int, v array<double>, n string").repartition(5)
    model = whitening.fit(df.select("v"), 4)
    parts = whitening.whiten(df, "v", model)
    assert model.count == 500 and parts.columns == df.columns
    got = np.array([r.v for r in parts.orderBy("vec_id").collect()])
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    want = (rows - rows.mean(0)) @ vectors[:, :1:-1] / np.sqrt(values[:1:-1])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-6) and whitening.identity_error(parts.select("v")) < 1e-9


def test_whitening_of_odd_vectors(spark):
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")], [1.0, 2.0], [1.0, 2.0]]
    df = spark.createDataFrame([(v,) for v in odd], "v array<float>")
    good = df.where(whitening.usable(df.v))
    assert good.count() == 2
    model = whitening.fit(good)
    assert model.directions.shape == (2, 0) and [r.v for r in whitening.whiten(good, "v", model).collect()] == [[], []]
    assert whitening.fit(df.limit(0)) is None
