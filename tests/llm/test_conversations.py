"""Repair and prefix trie of conversations against brute force."""

import hashlib
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from tempora.llm import conversation_repair, prefix_trie, queries
from tempora.llm.turns import conversation_turns

SCHEMA = "conv_id long, turn long, role string, text string, lead string, audit string"


def made_up_turns(seed, conversations=60):
    """Made up for the test: short turns, many of them faulty, repeated or without a number."""
    rng = random.Random(seed)
    rows = []
    for key in range(conversations):
        for turn in range(rng.choice([0, 1, 2, 3, 5, 9])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No!", "So be it", "Why?", "", " \t\n", None, "é", "Ja.\n", "x. y"])
            rows += [(key, rng.choice([turn, turn, turn + 1, None]), role, text, "own", "own")] * rng.choice([1, 1, 1, 2])
    return rows


def in_order(rows, key):
    turns = [(r[1], r[2] or "", r[3] or "") for r in rows if r[0] == key]
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))


def slow_repair(turns):
    blanks, seen, kinds = " \t\n\v\f\r", set(), []
    for _, role, text in turns:
        end = text.rstrip(blanks)
        kinds.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(place, said):
        """Cheapest letters and turns from here; ``said`` is what the repair has so far: '', 's', 'u' or 'a'."""
        found = [(0, "", ())] if place == len(turns) and said in ("", "a") else []
        after = "a" if said == "u" else "u"
        name = {"u": "user", "a": "assistant"}[after]
        choices = []
        if place < len(turns):
            _, role, text = turns[place]
            choices.append((4, "D", place + 1, said, ()))
            if kinds[place] in ("", "truncated"):
                extra = 3 * (kinds[place] == "truncated")
                if role[:1] == after or (role[:1] == "s" and not said):
                    choices.append((extra, "K", place + 1, role[0], ((role, text),)))
                choices.append((3 + extra, "R", place + 1, after, ((name, text),)))
        if (place, said) not in inserting:
            inserting.add((place, said))
            rest = best.__wrapped__(place, after)
            inserting.discard((place, said))
            found.append((3 + rest[0], "I" + rest[1], ((name, ""), *rest[2])))
        for cost, letter, onward, state, said_now in choices:
            rest = best(onward, state)
            found.append((cost + rest[0], letter + rest[1], said_now + rest[2]))
        return min(found, default=(10**9, "", ()))

    inserting = set()
    cost, audit, left = best(0, "")
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    roles = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()
    return (gaps, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


@pytest.mark.parametrize("seed", [1, 2])
def test_repair_is_the_cheapest_one(spark, seed):
    rows = made_up_turns(seed)
    ids = spark.range(-1, 60).withColumnRenamed("id", "conv_id")
    got = {r[0]: tuple(r)[1:] for r in queries.conversation_repairs(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert got == {key: slow_repair(in_order(rows, key)) for key in range(-1, 60)}


def test_long_runs_and_single_steps_agree():
    one = conversation_repair.edits
    rng = random.Random(3)
    for _ in range(200):
        symbols = "".join(rng.choice("BCDACFHNO") * rng.choice([1, 1, 2, 7]) for _ in range(rng.randrange(6)))
        letters, cost = one(symbols)
        assert len(letters.replace("I", "")) == len(symbols)
        step = conversation_repair.END
        for symbol in reversed(symbols):
            step = conversation_repair.passed(symbol, 1, step)
        assert cost == step[0]
    # Made up for the test: a user who says 3,001 different things in a row.
    letters, cost = one("C" * 3001)
    assert (len(letters), cost, letters[:6], letters[-2:]) == (3002, 1501 * 3, "KIKRKR", "KR")


def test_repaired_turns_of_rows_without_conversation(spark):
    rows = [(None, 1, "user", "Hello.", "own", "own"), (7, 1, "user", "Hello.", "own", "own"), (7, 2, "assistant", "Hi.", "own", "own")]
    left = conversation_repair.repaired(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in left] == [(7, "K", 1, "user", "Hello."), (7, "K", 2, "assistant", "Hi.")]
    assert conversation_repair.repaired(spark.createDataFrame([], SCHEMA)).count() == 0


def slow_trie(rows, keys):
    said = {key: [t[1:] for t in in_order(rows, key)] for key in keys}
    members = {}
    for key in sorted(keys):
        for depth in range(len(said[key]) + 1):
            members.setdefault(tuple(said[key][:depth]), []).append(key)
    nodes = []
    for start, convs in members.items():
        depth, below = len(start), [n for n in members if n[: len(start)] == start]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(said[c]) == depth)
        nodes.append((
            convs[0], depth, members[start[:-1]][0] if start else None, len(convs), sum(len(n) == depth + 1 for n in below),
            len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(nodes, key=str)


@pytest.mark.parametrize("cells", [prefix_trie.MOST_CELLS, 256, 8])
def test_trie_has_every_node_however_small_the_sketch(spark, monkeypatch, cells):
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", cells)
    rows = [r for r in made_up_turns(5) if r[0] % 3 or r[1] is None]
    # Made up for the test: conversations that begin alike, or are the same.
    rows += [(key, n, "user", f"turn {n}", "own", "own") for key in range(100, 130) for n in range(key % 7 + key // 120)]
    keys = {r[0] for r in rows} | {500, 501}
    ids = spark.createDataFrame([(k,) for k in keys], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert sorted(map(tuple, got.collect()), key=str) == slow_trie(rows, keys)


def test_trie_of_one_conversation_and_of_none(spark):
    one = spark.createDataFrame([(4, 1, "user", "a", "own", "own")], SCHEMA)
    assert sorted(map(tuple, prefix_trie.prefix_trie(one).collect())) == slow_trie([(4, 1, "user", "a")], {4})
    assert prefix_trie.prefix_trie(one.limit(0)).count() == 0


def test_turns_keep_their_order(spark):
    rows = [(1, 2, "user", "b", "", ""), (1, None, "user", "z", "", ""), (1, 2, "assistant", "c", "", ""), (1, 2, "user", None, "", "")]
    turns = conversation_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("turn", "role", "lead", "digest")
    assert [r.text for r in turns.select(F.col("text")).collect()] == ["z", "c", "", "b"]
