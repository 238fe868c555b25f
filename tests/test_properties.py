"""Properties: exact rounding, id formatting against a brute-force rule, rate bounds, order independence."""

from __future__ import annotations

import os
import random
import re
from fractions import Fraction

from pyspark.sql import functions as F

from lobbylens.functions.metrics import half_up
from lobbylens.functions.text import split_camel_case, strip_asset_prefix
from lobbylens.operators import boards as board_ops
from lobbylens.operators import reports as report_ops
from lobbylens.operators.catalog import NameLookup
from lobbylens.operators.matches import ranked_matches
from lobbylens.plans import reports
from lobbylens.sources.tables import read_table


def exact_half_up(a: int, b: int, scale: int, multiplier: int = 1):
    if b == 0:
        return None
    q = Fraction(multiplier * a, b) * 10**scale
    whole = (q.numerator * 2 + q.denominator) // (2 * q.denominator)
    return whole if scale == 0 else whole / 10**scale


def test_half_up_matches_exact_fractions(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(0, 8 * n), n) for n in (rng.randint(1, 400) for _ in range(3000))]
    pairs += [(41, 40), (0, 1), (5, 2), (1, 0), (7, 8)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = df.select("a", "b", half_up("a", "b").alias("r2"), half_up("a", "b", multiplier=100).alias("pct"),
                    half_up("a", "b", scale=0).alias("r0")).collect()
    for a, b, r2, pct, r0 in got:
        assert r2 == exact_half_up(a, b, 2)
        assert pct == exact_half_up(a, b, 2, 100)
        assert r0 == exact_half_up(a, b, 0)


def test_id_formatting_matches_a_regex_rule(spark):
    rng = random.Random(5)
    alphabet = "abcXYZ019_"
    ids = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(2000)]
    df = spark.createDataFrame([(i,) for i in ids], "s string")
    got = [r[0] for r in df.select(split_camel_case(strip_asset_prefix(F.col("s")))).collect()]

    def rule(s: str) -> str:
        tail = s.rsplit("_", 1)[-1]
        return re.sub(r"([a-z])([A-Z0-9])|([0-9])([a-z])",
                      lambda m: f"{m.group(1) or m.group(3)} {m.group(2) or m.group(4)}", tail)

    assert got == [rule(s) for s in ids]


def test_rates_are_ordered_in_every_report(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    for job in (reports.augment_stats, reports.champ_stats, reports.trait_stats, reports.item_stats,
                reports.item_type_stats, reports.champion_item_stats, reports.champion_tier_stats,
                reports.augment_pick_stats, reports.champion_daily_trend, reports.level_placement_stats):
        bad = job(spark, tables).where(
            (F.col("top_1_pct") < 0) | (F.col("top_1_pct") > F.col("top_4_pct")) | (F.col("top_4_pct") > 100)
            | (F.col("avg_placement") < 1)).count()
        assert bad == 0, job.__name__


def test_reports_do_not_depend_on_row_order_or_partitioning(spark, data_root):
    tables = os.path.join(data_root, "odd")
    docs = read_table(spark, tables, "match_docs")
    names = NameLookup(read_table(spark, tables, "asset_catalog"), "31.10.1")

    def champion_report(frame):
        ranked = ranked_matches(frame)
        return sorted(tuple(r) for r in report_ops.champ_stats_of_sums(
            board_ops.champion_sums_with_costs(board_ops.unit_item_rows(ranked, names))).collect())

    shuffled = docs.repartition(7).orderBy(F.rand(3))
    assert champion_report(docs) == champion_report(shuffled) == champion_report(docs.coalesce(1))
