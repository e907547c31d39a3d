"""The trie and the repair of conversations against brute-force versions, on small made-up turns."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from creditlens.llm import conversation_repair, conversation_trie
from creditlens.llm.conversation_repair import DELETE, INSERT, REROLE, START, TRUNCATED, Repair, conversation_repairs, lightest, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, audit string"

# Made-up chat turns. Conversations 1 to 4 share beginnings, 5 and 6 are equal, 7 has a null turn and
# null fields, 8 has repeated rows, and one row has no conversation.
CHATS = {
    1: [(0, "system", "Be brief."), (1, "user", "Hi?"), (2, "assistant", "Hello.")],
    2: [(0, "system", "Be brief."), (1, "user", "Hi?"), (2, "assistant", "Yes?"), (3, "user", "Thanks!")],
    3: [(0, "system", "Be brief."), (1, "user", "Bye")],
    4: [(0, "system", "Be brief.")],
    5: [(0, "user", "Same ütf."), (1, "assistant", "Same.")],
    6: [(3, "user", "Same ütf."), (9, "assistant", "Same.")],
    7: [(None, None, None), (0, "user", "  \n"), (2, "assistant", "x" * 70_000)],
    8: [(0, "user", "Again."), (0, "user", "Again."), (1, "user", "No stop"), (2, "assistant", "Well.")],
}
TURNLESS = [9, 10]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(c, *turn, 5, "extra") for c, chat in CHATS.items() for turn in chat] + [(None, 0, "user", "lost", 5, "extra")]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ids(spark):
    return spark.createDataFrame([(c,) for c in [*CHATS, *TURNLESS, None]], "conv_id bigint")


def in_order(chat):
    return sorted(((n, r or "", t or "") for n, r, t in chat), key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:]))


def nodes_by_hand(chats):
    """Every prefix with its members, straight from the definition."""
    members = defaultdict(list)
    sequences = {c: tuple(turn[1:] for turn in in_order(chat)) for c, chat in chats.items()}
    for c, sequence in sequences.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(c)
    rows = set()
    for prefix, who in members.items():
        below = [other for other in members if other[: len(prefix)] == prefix]
        children = [other for other in below if len(other) == len(prefix) + 1]
        leaves = [leaf for leaf in below if not any(len(other) > len(leaf) and other[: len(leaf)] == leaf for other in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(c) for c in sorted(who) if sequences[c] == prefix)
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.add((min(who), len(prefix), parent, len(who), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_turns", [1, 1 << 18])
def test_trie_has_every_distinct_beginning(turns, ids, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    found = [tuple(row) for row in conversation_trie.conversation_trie(turns, ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == nodes_by_hand(CHATS | dict.fromkeys(TURNLESS, []))


def test_trie_of_many_random_conversations(spark):
    draw = random.Random(2)
    chats = {c: [(n, draw.choice("ua"), draw.choice("xyz")) for n in range(draw.randrange(7))] for c in range(300)}
    rows = [(c, *turn) for c, chat in chats.items() for turn in chat]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    with_turns = {c: chat for c, chat in chats.items() if chat}
    assert {tuple(row) for row in conversation_trie.conversation_trie(turns).collect()} == nodes_by_hand(with_turns)


def test_empty_tables(turns):
    none = turns.where("false")
    assert conversation_trie.conversation_trie(none).count() == 0
    assert conversation_repairs(none).count() == repaired_turns(none).count() == 0


def faults_of(chat):
    faults = []
    for n, (_, role, text) in enumerate(chat):
        solid = text.rstrip(" \t\n\v\f\r")
        earlier = (role, text) in [turn[1:] for turn in chat[:n]]
        faults.append("blank" if not solid else "duplicate" if earlier else "truncated" if solid[-1] not in ".!?" else None)
    return faults


def cheapest_by_hand(chat):
    """Try all edits with up to two inserted turns before, between and after the given ones."""
    chat = in_order(chat)
    faults, best = faults_of(chat), None
    for edits in product("KRD", repeat=len(chat)):
        if any(edit != "D" and fault in ("blank", "duplicate") for edit, fault in zip(edits, faults)):
            continue
        for inserted in product(range(3), repeat=len(chat) + 1):
            audit = "I" * inserted[0] + "".join(edit + "I" * n for edit, n in zip(edits, inserted[1:]))
            cost = INSERT * sum(inserted) + REROLE * edits.count("R") + DELETE * edits.count("D")
            cost += TRUNCATED * sum(edit != "D" and fault == "truncated" for edit, fault in zip(edits, faults))
            if best and (cost, audit) >= best[0]:
                continue
            slots, rows = [], iter(chat)
            for edit in audit:
                _, role, text = (None, "", "") if edit == "I" else next(rows)
                if edit != "D":
                    slots.append((role if edit == "K" else None, text))
            for system in (False, True):
                due = ["system"] * system + ["user", "assistant"] * len(slots)
                fits = all(role is None and want != "system" or role is not None and role[:1] == want[0] for (role, _), want in zip(slots, due))
                if fits and (not slots or len(slots) - system >= 2 and (len(slots) - system) % 2 == 0):
                    best = (cost, audit), [f"{role or want}:{text}" for (role, text), want in zip(slots, due)]
    return best


def test_repairs_are_the_cheapest(spark, turns, ids):
    draw = random.Random(3)
    texts = ["A.", "B?", "C", " ", "D!"]
    more = {c: [(n, draw.choice(["user", "assistant", "system", "tool"]), draw.choice(texts)) for n in range(draw.randrange(1, 5))] for c in range(100, 140)}
    rows = [(c, *turn, 5, "extra") for c, chat in more.items() for turn in chat]
    found = {row["conv_id"]: row for row in conversation_repairs(turns.union(spark.createDataFrame(rows, SCHEMA)), ids).collect()}
    chats = CHATS | more
    assert set(found) == set(chats) | set(TURNLESS)
    for c, chat in chats.items():
        (cost, audit), lines = cheapest_by_hand(chat)
        assert (found[c]["cost"], found[c]["audit"]) == (cost, audit), c
        assert found[c]["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        faults = faults_of(in_order(chat))
        assert [found[c][name] for name in ("blank", "duplicate", "truncated")] == [faults.count(name) for name in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for _, role, _ in in_order(chat)]
        assert found[c]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = [n for n, _, _ in chat if n is not None]
        assert found[c]["gaps"] == max(numbers) - min(numbers) + 1 - len(set(numbers))
    assert tuple(found[9])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_long_conversations_are_repaired_in_stretches():
    draw = random.Random(4)
    for _ in range(20):
        roles = draw.choices(["user", "assistant", "system"], [5, 5, 1], k=400)
        texts = [draw.choice(["Fine.", "cut", ""]) + str(n) * (n % 3 > 0) + draw.choice([".", ""]) for n in range(400)]
        edits, repair = [], Repair(lambda edit, role, text: edits.append((edit, role)))
        for n, (role, text) in enumerate(zip(roles, texts)):
            repair.read(n, role, text)
        waiting = len(repair.waiting)
        repair.end()
        chat = [conversation_repair.Turn(role, text, fault) for role, text, fault in zip(roles, texts, faults_of(list(zip(range(400), roles, texts))))]
        ends = lightest(chat, {START: (0, "")})
        assert (repair.cost, "".join(repair.audit)) == min(ends[place] for place in (START, conversation_repair.ASSISTANT) if place in ends)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for edit, role in edits if edit != "D"))
        assert waiting < 200


def test_repaired_turns_are_well_formed(turns):
    chats = defaultdict(list)
    for row in sorted(repaired_turns(turns).collect(), key=lambda row: (row["conv_id"], row["position"])):
        chats[row["conv_id"]].append(row["role"][0])
    assert chats and all(re.fullmatch("s?(ua)+", "".join(chat)) for chat in chats.values())
