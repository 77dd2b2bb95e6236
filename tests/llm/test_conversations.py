"""Conversation repair against a search over all edits. All turns are made up for these tests."""

import heapq
import random
import re

from vesta.llm.conversations import Costs, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, row int"


def search(turns):
    """Cheapest and then alphabetically first edits, by visiting partial repairs in that order."""
    seen, rows = set(), []
    for role, text in turns:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        rows.append((role, "blank" if not bare else "duplicate" if (role, text) in seen
                     else "truncated" if bare[-1] not in ".!?" else "", text))
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, out = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return rows, cost, audit, list(out)
        if len(audit) > 3 * len(rows) + 2 or not re.fullmatch("s?(ua)*u?", roles) or (at, roles, audit) in done:
            continue
        done.add((at, roles, audit))
        for new in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, roles + new[0], (*out, (new, ""))))
        if at < len(rows):
            role, fault, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles, out))
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + (role[:1] or "?"), (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, roles + new[0], (*out, (new, text))))


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Well. \t", "é…", None]
    roles = ["user", "assistant", "system", "user", "assistant", None, "", "User", "unknown"]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(roles[:rng.choice([3, 9])]), rng.choice(texts))
            for c in range(150) for _ in range(rng.randint(1, 6))]
    rows += [(500 + i, t, "ua"[t % 2] + "x", f"{t}.") for i in range(3) for t in range(6)] + [(None, 1, "user", "Hi.")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    got = {r.conv_id: r for r in repair_conversations(df).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        own = sorted(((t is not None, t or 0, role if role is not None else " ", text if text is not None else " ")
                      for c, t, role, text in rows if c == conv))
        turns = {t for known, t, *_ in own if known}
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        found, cost, audit, repaired = search([x[2:] for x in own])
        assert (r.cost, r.audit) == (cost, audit)
        assert [tuple(x) for x in r.repaired] == repaired
        assert [r.blank, r.duplicate, r.truncated] == [
            sum(f == fault for _, f, _ in found) for fault in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(found, found[1:]))
    assert repair_conversations(df.limit(0)).count() == 0


def test_cheap_inserts_fill_gaps():
    assert cheapest_edits([("u", "")], Costs(insert=1)) == (1, "KI")
    assert cheapest_edits([("s", "")], Costs(insert=1, delete=3)) == (2, "IR")
    assert cheapest_edits([("s", "")], Costs(insert=1, delete=3, rerole=9)) == (2, "KII")
    assert cheapest_edits([("a", ""), ("a", "")], Costs(insert=1, delete=9, rerole=9)) == (2, "IKIK")
    assert cheapest_edits([]) == (0, "")
    cost, audit = cheapest_edits([("u", ""), ("a", ""), ("a", "duplicate")] * 700)
    assert cost == 1400 and audit == "KKD" * 700
