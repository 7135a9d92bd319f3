"""Conversation repair against a plain search over all edits."""

import hashlib
import random
from functools import cache

import pytest

from cohortlens.llm import conversation_repair as repair

R = random.Random(3)


def plain_edits(codes):
    """Least (cost, audit), by trying every edit at every place."""

    @cache
    def best(at, last, inserted):
        """``last`` is the role before: 0 system, 1 user, 2 assistant, None at the start."""
        found = [(0, "")] if at == len(codes) and last in (None, 2) else []
        wanted = 2 if last == 1 else 1

        def edit(name, cost, next_at, role, n=0):
            rest = best(next_at, role, n)
            found.append((cost + rest[0], name + rest[1]))

        if at < len(codes):
            role, late = codes[at] & 3, int(bool(codes[at] & 4))
            edit("D", 3, at + 1, last)
            if codes[at] < 8:
                edit("R", 2 + late, at + 1, wanted)
                if role == wanted or role == 0 and last is None:
                    edit("K", late, at + 1, role)
        if inserted < 3:
            edit("I", 2, at, wanted, inserted + 1)
        return min(found, default=(10**9, ""))

    return best(0, None, 0)


def test_cheapest_edits():
    for _ in range(2000):
        codes = bytes(R.choice([0, 1, 1, 2, 2, 3]) + R.choice([0, 0, 0, 4, 8]) for _ in range(R.randint(0, 9)))
        assert repair.cheapest_edits(codes) == plain_edits(codes)


def test_long_conversations_keep_only_some_rows(monkeypatch):
    codes = bytes((1 + i % 2 if R.random() < 0.8 else R.randint(0, 3)) + R.choice([0] * 9 + [4, 8]) for i in range(200))
    monkeypatch.setattr(repair, "WHOLE", 10)
    assert repair.cheapest_edits(codes) == plain_edits(codes)


# made-up conversations: (id, turn, role, text)
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "Why?"), (2, 3, "assistant", "Because"), (2, 4, "assistant", " \n"), (2, 4, "assistant", "Because"), (2, 9, "user", "I see."),
    (3, None, None, None), (3, None, "user", "é" * 100_000 + "."), (4, 5, "tool", "42"), (4, 5, "tool", "42"), (None, 1, "user", "Who?"),
]
REPORTS = {  # gaps, blank, duplicate, truncated, illegal, cost, audit, repaired turns
    1: (0, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hello?\nassistant:Hello!"),
    2: (6, 1, 1, 1, 2, 9, "KKDDKI", "user:Why?\nassistant:Because\nuser:I see.\nassistant:"),
    3: (0, 1, 0, 0, 1, 5, "DKI", "user:" + "é" * 100_000 + ".\nassistant:"),
    4: (0, 0, 1, 1, 1, 6, "DD", ""),
    None: (0, 0, 0, 0, 0, 2, "KI", "user:Who?\nassistant:"),
}


@pytest.fixture
def conversations(spark):
    # the last columns have names that the job uses inside
    rows = [(*t, "x", 7) for t in TURNS]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string, code int").repartition(3)


def test_reports(conversations):
    found = {r[0]: tuple(r)[1:] for r in repair.conversation_reports(conversations).collect()}
    assert found == {i: (*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest()) for i, r in REPORTS.items()}


def test_repaired_turns(conversations):
    rows = sorted(repair.repaired_turns(conversations).where("id is not null").collect())
    for i in (1, 2, 3):
        assert "\n".join(f"{r.role}:{r.text}" for r in rows if r.id == i) == REPORTS[i][-1]
    assert repair.conversation_reports(conversations.limit(0)).collect() == []
