import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from lobbylens.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"
BLANK = " \t\n\v\f\r"


def cheapest(turns):
    """Try every way to edit (role initial, must go, truncated) turns; at most two turns are inserted."""
    best = None
    for inserts in range(3):
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), inserts):
            items = [x for i in range(len(turns) + 1) for x in ["I"] * places.count(i) + turns[i:i + 1]]
            for edits in itertools.product(*["ua" if x == "I" else "D" if x[1] else "DKua" for x in items]):
                roles, cost, audit = "", 0, ""
                for item, edit in zip(items, edits):
                    if item == "I":
                        roles, cost, audit = roles + edit, cost + 5, audit + "I"
                    elif edit == "D":
                        cost, audit = cost + 2, audit + "D"
                    else:
                        roles += item[0] if edit == "K" else edit
                        cost, audit = cost + 5 * item[2] + (edit != "K"), audit + ("K" if edit == "K" else "R")
                if re.fullmatch("(s?(ua)+)?", roles):
                    best = min(best or (cost, audit), (cost, audit))
    return best


def test_cheapest_edits_equal_trying_all():
    endings = repair.Endings()
    symbols = {"s": "s", "u": "u", "a": "a", "x": "x", "U": "u", "A": "a", "0": None, "6": None}
    signatures = ["".join(x) for n in range(5) for x in itertools.product(symbols, repeat=n)]
    random.Random(1).shuffle(signatures)
    for signature in sorted(signatures[:500], key=lambda x: x[::-1]) + signatures[:20]:
        turns = [(symbols[x] or "x", symbols[x] is None, x.isupper()) for x in signature]
        assert endings.repair(signature) == cheapest(turns), signature


def test_inserted_turns(monkeypatch):
    """Where deleting is dear, turns are inserted."""
    monkeypatch.setattr(repair, "DELETE", 20)
    monkeypatch.setattr(repair, "REROLE", 20)
    assert repair.Endings().repair("uaua") == (0, "KKKK")
    assert repair.Endings().repair("au") == (10, "IKKI")


def expected(turns):
    """The report of one conversation of made-up turns, by plain loops over the sorted rows."""
    turns = sorted(turns, key=lambda t: tuple((x is not None, x) for x in t[1:4]))
    seen, faults, marks = set(), [], []
    for _, _, role, text, _ in turns:
        visible = (text or "").strip(BLANK)
        fault = ("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
        faults.append(fault)
        initial = (role or "x")[0]
        marks.append((initial if initial in "sua" else "x", fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {t[1] for t in turns if t[1] is not None}
    cost, audit = cheapest(marks) if turns else (0, "")
    lines, rows, before = [], iter(turns), ""
    for edit in audit:
        _, _, role, text, _ = next(rows)
        if edit != "D":
            role = role if edit == "K" else "assistant" if before == "u" else "user"
            before = role[0]
            lines.append(f"{role}:{text}")
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(x) for x in ("blank", "duplicate", "truncated")],
            sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marks, marks[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_report(spark, space):
    rng = random.Random(9)
    rows = []
    for conv in [None, *range(120)]:
        for turn in range(rng.randint(0, 5)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None])
            text = rng.choice(["Fine.", "What?", "cut off", " \n", "", None, "Ends in space. \t", f"Turn {turn}!", "é…"])
            rows.append((conv, rng.choice([turn, turn, turn * 3, None]), role, text, "x"))
            if rng.random() < 0.2:
                rows.append(rows[-1])
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    asked = spark.createDataFrame([(i,) for i in {r[0] for r in rows} | {1000}], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair.repair_report(turns, asked, space).collect()}
    assert got == {conv: expected([r for r in rows if r[0] == conv]) for conv in {r[0] for r in rows} | {1000}}


def test_long_conversation_over_many_batches(spark, space):
    turns = spark.range(50_001).select(
        F.lit(3).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    audits = repair.audit_conversations(turns, space)
    row = audits.first()
    assert (row["cost"], len(row["audit"]), row["audit"].count("D")) == (2, 50_001, 1)
    roles = repair.repaired_turns(turns, audits).groupBy("role").count().collect()
    assert {r[0]: r[1] for r in roles} == {"user": 25_000, "assistant": 25_000}


def test_no_turns(spark, space):
    none = spark.createDataFrame([], SCHEMA)
    assert repair.repair_report(none, none, space).collect() == []
