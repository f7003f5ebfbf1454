"""Behavioural constraints discovered from a log: log skeleton, Declare, alpha places.

Constraints only depend on activity sequences, so the log is first reduced to
its variants, weighted by their case counts. Pairs of activities that never
occur together are derived from per-activity totals instead of being joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.functions.log import ACTIVITY, CASE, cases, one_row_join, variants
from tracemill.functions.ordering import PAIR_RULES, pair_rules
from tracemill.operators.discovery import dfg_edges, two_step_loops
from tracemill.operators.stats import start_end_activities
from tracemill.session import Scratch, ship_package


#: A share of a count may fall short of the whole number it stands for by rounding.
_ROUNDING = 1 + 1e-12


def _variant_positions(log: DataFrame) -> DataFrame:
    """(vid, n_cases, pos, activity) for every position of every distinct variant; ``vid`` is a digest of it."""
    v = variants(log).withColumn("vid", F.unhex(F.md5(F.to_json("variant").cast("binary"))))
    return v.select("vid", "n_cases", F.posexplode("variant").alias("pos", ACTIVITY))


def log_skeleton(log: DataFrame, noise: float = 0.0) -> DataFrame:
    """Log-skeleton relations that hold in all but a share ``noise`` of the cases containing ``a``, plus activ_freq.

    Relations for a != b: equivalence (same counts), always_after (b occurs and
    last a before last b), always_before (b occurs and first b before first a),
    never_together (b absent), directly_follows (some b right after an a).
    ``activ_freq`` lists how often (0 included) an activity occurs in a case: its most common counts, ties to
    the smaller, until they cover all but that share of the cases.
    """
    if not 0 <= noise <= 1:
        raise ValueError("noise must be between 0 and 1")
    vp = _variant_positions(log)
    per = vp.groupBy("vid", "n_cases", ACTIVITY).agg(
        F.count(F.lit(1)).alias("cnt"), F.min("pos").alias("first"), F.max("pos").alias("last")
    )
    a = per.select("vid", "n_cases", F.col(ACTIVITY).alias("a"), F.col("cnt").alias("ca"), F.col("first").alias("fa"), F.col("last").alias("la"))
    b = per.select("vid", F.col(ACTIVITY).alias("b"), F.col("cnt").alias("cb"), F.col("first").alias("fb"), F.col("last").alias("lb"))
    df_pairs = (
        vp.select("vid", "pos", F.col(ACTIVITY).alias("a"))
        .join(vp.select("vid", (F.col("pos") - 1).alias("pos"), F.col(ACTIVITY).alias("b")), ["vid", "pos"])
        .where(F.col("a") != F.col("b"))
        .select("vid", "a", "b")
        .distinct()
        .withColumn("df", F.lit(True))
    )
    holds = {
        "equivalence": F.col("ca") == F.col("cb"),
        "always_after": F.col("la") < F.col("lb"),
        "always_before": F.col("fb") < F.col("fa"),
        "directly_follows": F.col("df"),
        "together": F.lit(True),
    }
    both = (
        a.join(b, "vid")
        .where(F.col("a") != F.col("b"))
        .join(df_pairs, ["vid", "a", "b"], "left")
        .groupBy("a", "b")
        .agg(*[F.sum(F.when(condition, F.col("n_cases"))).alias(relation) for relation, condition in holds.items()])
    )
    with_a = per.groupBy(F.col(ACTIVITY).alias("a")).agg(F.sum("n_cases").alias("n_with"))
    # Every ordered pair of distinct activities; the activity vocabulary bounds this table.
    pairs = with_a.crossJoin(with_a.select(F.col("a").alias("b"))).where(F.col("a") != F.col("b"))
    pairs = pairs.join(both, ["a", "b"], "left").fillna(0, list(holds))
    broken = {relation: F.col("n_with") - F.col(relation) for relation in holds if relation != "together"}
    broken["never_together"] = F.col("together")
    exceptions = F.explode(F.array(*[F.struct(F.lit(r).alias("relation"), n.alias("n")) for r, n in broken.items()]))
    relations = pairs.select("a", "b", "n_with", exceptions.alias("x")).where(F.col("x.n") <= noise * F.col("n_with") * _ROUNDING)

    n_all = vp.where(F.col("pos") == 0).agg(F.sum("n_cases").alias("n_all"))
    counts = per.groupBy(F.col(ACTIVITY).alias("a"), F.col("cnt").alias("n")).agg(F.sum("n_cases").alias("k"))
    absent = one_row_join(with_a, n_all).select("a", F.lit(0).cast("bigint").alias("n"), (F.col("n_all") - F.col("n_with")).alias("k"))
    commonest = Window.partitionBy("a").orderBy(F.desc("k"), "n").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    frequencies = one_row_join(counts.unionByName(absent).where(F.col("k") > 0).repartition("a"), n_all)
    # a count stays unless it and all rarer ones make up the noise
    frequencies = frequencies.withColumn("rest", F.sum("k").over(commonest)).where(F.col("rest") > noise * F.col("n_all") * _ROUNDING)
    return relations.select("x.relation", "a", "b", F.lit(None).cast("bigint").alias("n")).unionByName(
        frequencies.select(F.lit("activ_freq").alias("relation"), "a", F.lit(None).cast("string").alias("b"), "n")
    )


def skeleton_violations(log: DataFrame, skeleton: DataFrame) -> DataFrame:
    """Every case with each constraint of a log skeleton that it breaks; ``n`` is the case's count of ``a``.

    A relation binds the cases that contain ``a``, ``activ_freq`` binds all. Variants are judged once each.
    """
    skeleton = Scratch(log.sparkSession, "skeleton").store(skeleton)
    by_case = cases(log).select(CASE, "variant")
    distinct = by_case.select("variant").distinct().withColumn("vid", F.unhex(F.md5(F.to_json("variant").cast("binary"))))
    vp = distinct.select("vid", F.posexplode("variant").alias("pos", "a"))
    per = vp.groupBy("vid", "a").agg(F.count("*").alias("n"), F.min("pos").alias("first"), F.max("pos").alias("last"))
    other = per.select("vid", F.col("a").alias("b"), F.col("n").alias("nb"), F.col("first").alias("fb"), F.col("last").alias("lb"))
    pairs = distinct.select("vid", F.explode(F.array_distinct(F.arrays_zip(F.col("variant").alias("a"), F.expr("slice(variant, 2, size(variant))").alias("b")))).alias("p"))
    pairs = pairs.select("vid", "p.a", "p.b", F.lit(True).alias("follows"))
    relation = F.col("relation")
    holds = (
        F.when(relation == "equivalence", F.col("n") == F.col("nb"))
        .when(relation == "always_after", F.col("last") < F.col("lb"))
        .when(relation == "always_before", F.col("fb") < F.col("first"))
        .when(relation == "directly_follows", F.col("follows"))
        .otherwise(F.col("nb").isNull())
    )
    bound = per.join(skeleton.where(relation != "activ_freq").select("relation", "a", "b"), "a")
    broken = bound.join(other, ["vid", "b"], "left").join(pairs, ["vid", "a", "b"], "left").where(~F.coalesce(holds, F.lit(False)))

    allowed = skeleton.where(relation == "activ_freq").groupBy("a").agg(F.collect_set("n").alias("allowed"))
    unusual = per.join(allowed, "a").where(~F.array_contains("allowed", F.col("n")))
    needed = allowed.where(~F.array_contains("allowed", F.lit(0).cast("long"))).agg(F.collect_set("a").alias("needed"))
    lacking = one_row_join(distinct, needed).select("vid", F.explode(F.array_except("needed", "variant")).alias("a"), F.lit(0).cast("long").alias("n"))
    frequency = unusual.select("vid", "a", "n").unionByName(lacking).select("vid", F.lit("activ_freq").alias("relation"), "a", F.lit(None).cast("string").alias("b"), "n")
    found = broken.select("vid", "relation", "a", "b", "n").unionByName(frequency).join(distinct, "vid")
    return by_case.join(found, "variant").select(CASE, "relation", "a", "b", "n")


# ---------------------------------------------------------------- Declare

#: Sums of pairs that a task holds before it passes them on.
MAX_PAIR_SUMS = 500_000

UNARY = ("existence", "absence", "exactly_one", "init")
# template -> (activated by, satisfied when only the activating side is present)
BINARY = {
    "responded_existence": ("a", False),
    "coexistence": ("ab", False),
    "noncoexistence": ("ab", True),
    "response": ("a", False),
    "precedence": ("b", False),
    "altresponse": ("a", False),
    "altprecedence": ("b", False),
    "chainresponse": ("a", False),
    "chainprecedence": ("b", False),
    "succession": ("ab", False),
    "altsuccession": ("ab", False),
    "chainsuccession": ("ab", False),
    "nonsuccession": ("a", True),
    "nonchainsuccession": ("a", True),
}


def declare(log: DataFrame, min_support_ratio: float | None = None, min_confidence_ratio: float | None = None) -> DataFrame:
    """Declare constraints with support (cases activating) and confidence (cases satisfying).

    Pairs present together in a variant are judged in one scan of it, and each task sums them up by the set of
    rules that hold; pairs where one side is missing follow from per-activity case counts.
    """
    v = Scratch(log.sparkSession, "declare").store(variants(log))
    n_cases = v.agg(F.sum("n_cases").alias("N"))
    ship_package(log.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: Counter = Counter()

        def rows() -> pd.DataFrame:
            return pd.DataFrame([(*key, n) for key, n in sums.items()], columns=["a", "b", "rules", "n"])

        for pdf in batches:
            for variant, n in zip(pdf["variant"], pdf["n_cases"], strict=True):
                place, bits = pair_rules(list(variant))
                for a, row in zip(place, bits.tolist(), strict=True):
                    for b, held in zip(place, row, strict=True):
                        if a != b:
                            sums[a, b, held] += int(n)
            if len(sums) > MAX_PAIR_SUMS:
                yield rows()
                sums.clear()
        yield rows()

    both = (
        v.repartition(int(v.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("variant"))
        .mapInPandas(run, "a string, b string, rules bigint, n bigint")
        .groupBy("a", "b", "rules")
        .agg(F.sum("n").alias("n"))
    )
    held = [F.when(F.col("rules").bitwiseAND(1 << i) != 0, F.lit(t)) for i, t in enumerate(PAIR_RULES)]
    together = [F.lit("responded_existence"), F.lit("coexistence")]
    sat_both = (
        both.select(F.explode(F.array(*together, *held)).alias("template"), "a", "b", "n")
        .where(F.col("template").isNotNull())
        .groupBy("template", "a", "b")
        .agg(F.sum("n").alias("sat_both"))
    )
    per_act = v.select(F.explode(F.array_distinct("variant")).alias("act"), "n_cases").groupBy("act").agg(F.sum("n_cases").alias("n_with"))
    co = (
        v.select(F.array_distinct("variant").alias("acts"), "n_cases")
        .select(F.explode("acts").alias("a"), "acts", "n_cases")
        .select("a", F.explode("acts").alias("b"), "n_cases")
        .where(F.col("a") != F.col("b"))
        .groupBy("a", "b")
        .agg(F.sum("n_cases").alias("n_ab"))
    )
    pa = per_act.select(F.col("act").alias("a"), F.col("n_with").alias("n_a"))
    pb = per_act.select(F.col("act").alias("b"), F.col("n_with").alias("n_b"))
    # Ordered pairs of distinct activities; bounded by the activity vocabulary.
    pairs = pa.crossJoin(pb).where(F.col("a") != F.col("b")).join(co, ["a", "b"], "left").withColumn("n_ab", F.coalesce("n_ab", F.lit(0)))
    templates = pairs.sparkSession.createDataFrame(
        [(t, act, only) for t, (act, only) in BINARY.items()], "template string, act_by string, sat_alone boolean"
    )
    tb = pairs.crossJoin(F.broadcast(templates)).join(sat_both, ["template", "a", "b"], "left").withColumn(
        "sat_both", F.coalesce("sat_both", F.lit(0))
    )
    only_a = F.col("n_a") - F.col("n_ab")
    only_b = F.col("n_b") - F.col("n_ab")
    support = F.when(F.col("act_by") == "a", F.col("n_a")).when(F.col("act_by") == "b", F.col("n_b")).otherwise(
        F.col("n_a") + F.col("n_b") - F.col("n_ab")
    )
    alone = F.when(F.col("act_by") == "a", only_a).when(F.col("act_by") == "b", only_b).otherwise(only_a + only_b)
    confidence = F.col("sat_both") + F.when(F.col("sat_alone"), alone).otherwise(F.lit(0))
    binary = tb.select("template", "a", "b", support.alias("support"), confidence.alias("confidence"))
    # Unary templates: every case activates them.
    per_case_counts = v.select(F.explode("variant").alias("act"), "variant", "n_cases").groupBy("variant", "act", "n_cases").agg(
        F.count(F.lit(1)).alias("k")
    )
    firsts = v.select(F.col("variant")[0].alias("act"), "n_cases").groupBy("act").agg(F.sum("n_cases").alias("n_init"))
    uc = per_case_counts.groupBy("act").agg(
        F.sum("n_cases").alias("n_with"), F.sum(F.when(F.col("k") == 1, F.col("n_cases")).otherwise(0)).alias("n_one")
    )
    u = uc.join(firsts, "act", "left").crossJoin(n_cases).select(
        "act", "N", "n_with", "n_one", F.coalesce("n_init", F.lit(0)).alias("n_init")
    )
    unary = u.select(
        "act",
        "N",
        F.explode(
            F.array(
                F.struct(F.lit("existence").alias("template"), F.col("n_with").alias("c")),
                F.struct(F.lit("absence").alias("template"), (F.col("N") - F.col("n_with")).alias("c")),
                F.struct(F.lit("exactly_one").alias("template"), F.col("n_one").alias("c")),
                F.struct(F.lit("init").alias("template"), F.col("n_init").alias("c")),
            )
        ).alias("t"),
    ).select("t.template", F.col("act").alias("a"), F.lit(None).cast("string").alias("b"), F.col("N").alias("support"), F.col("t.c").alias("confidence"))
    out = unary.unionByName(binary).crossJoin(n_cases).where(F.col("support") > 0)
    if min_support_ratio is not None:
        out = out.where(F.col("support") / F.col("N") >= min_support_ratio)
    if min_confidence_ratio is not None:
        out = out.where(F.col("confidence") / F.col("support") >= min_confidence_ratio)
    return out.select("template", "a", "b", F.col("support").cast("bigint"), F.col("confidence").cast("bigint"))


#: Rules on the order of two activities that a case can be said to break.
ORDER_RULES = tuple(t for t in PAIR_RULES if not t.startswith("non"))


def declare_violations(log: DataFrame, min_support_ratio: float = 0.1, min_confidence_ratio: float = 0.9) -> DataFrame:
    """Learn the rules on the order of activities that nearly all cases keep, and list every case that breaks one.

    Columns: case_id, template, a, b and the rule's confidence, the share of the cases it applies to that keep it.
    Both activities of a rule occur in at least ``min_support_ratio * min_confidence_ratio`` of all cases, so there
    are few rules however large the log is, and they travel to the tasks that judge each variant once.
    """
    learned = declare(log, min_support_ratio, min_confidence_ratio).where(F.col("template").isin(*ORDER_RULES))
    rules = [(r.template, PAIR_RULES.index(r.template), BINARY[r.template][0], r.a, r.b, r.confidence / r.support) for r in learned.collect()]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            broken = []
            for variant in pdf["variant"]:
                place, bits = pair_rules(list(variant))
                for template, bit, applies_with, a, b, confidence in rules:
                    has = {"a": a in place, "b": b in place}
                    if any(has[x] for x in applies_with) and not (all(has.values()) and bits[place[a], place[b]] >> bit & 1):
                        broken.append((variant, template, a, b, confidence))
            yield pd.DataFrame(broken, columns=["variant", "template", "a", "b", "confidence"])

    by_case = cases(log).select(CASE, "variant")
    distinct = by_case.select("variant").distinct()
    found = distinct.mapInPandas(run, "variant array<string>, template string, a string, b string, confidence double")
    return by_case.join(found, "variant").select(CASE, "template", "a", "b", "confidence")


# ---------------------------------------------------------------- alpha


def footprint_counts(log: DataFrame, max_activities: int = 2_000) -> tuple[list[str], dict, list[str], list[str]]:
    """Activities, directly-follows counts, first and last activities, collected (bounded by activities^2)."""
    se = start_end_activities(log)
    acts = sorted(r[0] for r in log.select(ACTIVITY).distinct().limit(max_activities + 1).collect())
    if len(acts) > max_activities:
        raise ValueError(f"more than {max_activities} activities; too many for a footprint-based miner")
    counts = {(r["source"], r["target"]): int(r["n"]) for r in dfg_edges(log).collect()}
    bounds = se.select("kind", ACTIVITY).collect()
    starts = sorted(r[ACTIVITY] for r in bounds if r["kind"] == "start")
    ends = sorted(r[ACTIVITY] for r in bounds if r["kind"] == "end")
    return acts, counts, starts, ends


def alpha_footprint(log: DataFrame, max_activities: int = 2_000) -> tuple[list[str], set[tuple[str, str]], list[str], list[str]]:
    """The directly-follows relation, first and last activities, collected (bounded by activities^2)."""
    acts, counts, starts, ends = footprint_counts(log, max_activities)
    return acts, set(counts), starts, ends


def maximal_places(acts, causal, unrelated) -> list[tuple[list[str], list[str]]]:
    """Maximal (A, B), both with members: ``causal(a, b)`` for all a in A, b in B, and ``unrelated`` within A and B.

    All conditions are on pairs, so the places are the maximal cliques of a graph in which each activity stands twice,
    as a member of A and of B. A pivot (Bron and Kerbosch) keeps the search to maximal ones: its work follows the
    number of places, not of their parts.
    """
    nodes = [(side, a) for side in (0, 1) for a in acts if unrelated(a, a)]

    def fits(x, y):
        if x[0] == y[0]:
            return x != y and unrelated(x[1], y[1])
        return causal(x[1], y[1]) if x < y else causal(y[1], x[1])

    near = {x: {y for y in nodes if fits(x, y)} for x in nodes}
    places = []
    todo = [(frozenset(), set(nodes), set())]
    while todo:
        chosen, left, tried = todo.pop()
        if len({side for side, _ in chosen | left}) < 2:
            continue
        if not left and not tried:
            places.append(tuple(sorted(a for side, a in chosen if side == s) for s in (0, 1)))
        if not left:
            continue
        pivot = max(left | tried, key=lambda x: len(left & near[x]))
        for x in left - near[pivot]:
            todo.append((chosen | {x}, left & near[x], tried & near[x]))
            left, tried = left - {x}, tried | {x}
    return places


def alpha_place_sets(acts, follows, starts, ends) -> list[tuple[list[str], list[str]]]:
    """Maximal (A, B) with a -> b for all a in A, b in B and # within A and within B, plus source and sink."""

    def causal(x, y):
        return (x, y) in follows and (y, x) not in follows

    def unrelated(x, y):
        return (x, y) not in follows and (y, x) not in follows

    out = maximal_places(acts, causal, unrelated)
    out.append(([], sorted(starts)))
    out.append((sorted(ends), []))
    return sorted(out)


def alpha_places(log: DataFrame) -> DataFrame:
    """Places of the alpha-algorithm net as (inputs, outputs) activity arrays, with source and sink."""
    acts, follows, starts, ends = alpha_footprint(log)
    rows = alpha_place_sets(acts, follows, starts, ends)
    return log.sparkSession.createDataFrame(rows, "inputs array<string>, outputs array<string>")



def alpha_net(log: DataFrame):
    """The alpha-algorithm Petri net: one transition per activity, one place per maximal (A, B) pair.

    The source place (no inputs) holds the initial token and the sink place (no
    outputs) the final one. Returns the in-memory net; its size is bounded by
    the activity alphabet.
    """
    acts, follows, starts, ends = alpha_footprint(log)
    return _place_net("alpha", acts, alpha_place_sets(acts, follows, starts, ends))


def _place_net(net_id: str, acts, sets):
    """A net with one transition per activity and one place per (inputs, outputs) pair."""
    from tracemill.sources.nets import build_net

    nodes, arcs = [], []
    for i, (ins, outs) in enumerate(sets):
        pid = f"p_{i}"
        nodes.append({"node_id": pid, "node_kind": "place", "label": None,
                      "initial_tokens": int(not ins), "final_tokens": int(not outs)})
        arcs += [(f"t_{a}", pid) for a in ins] + [(pid, f"t_{b}") for b in outs]
    nodes += [{"node_id": f"t_{a}", "node_kind": "transition", "label": a} for a in acts]
    return build_net(net_id, nodes, arcs)


def _bindings(names: list[str], together: set[tuple[str, str]]) -> list[list[str]]:
    """For each name a largest group around it in which every two go together, each group once."""
    groups = set()
    for name in names:
        group = [name]
        for other in names:
            if other != name and all((other, x) in together for x in group):
                group.append(other)
        groups.add(tuple(sorted(group)))
    return [list(g) for g in sorted(groups)]


def _binding_net(net_id: str, outputs: dict[str, list[list[str]]], inputs: dict[str, list[list[str]]], starts: list[str], ends: list[str]):
    """A net in which a silent transition chooses what follows an activity, and another what it waits for.

    Between an activity and each one that follows it lies a place of its own.
    """
    from tracemill.sources.nets import build_net

    places, silent, arcs = {"source": (1, 0), "sink": (0, 1)}, [], []

    def choose(before: list[str], after: list[str]) -> None:
        name = f"s_{len(silent)}"
        silent.append(name)
        places.update({p: (0, 0) for p in (*before, *after) if p not in places})
        arcs.extend([*((p, name) for p in before), *((name, p) for p in after)])

    acts = sorted(outputs)
    for i, act in enumerate(acts):
        arcs += [(f"in_{i}", f"t_{i}"), (f"t_{i}", f"out_{i}")]
        places |= {f"in_{i}": (0, 0), f"out_{i}": (0, 0)}
        for group in outputs[act]:
            choose([f"out_{i}"], [f"p_{i}_{acts.index(b)}" for b in group])
        for group in inputs[act]:
            choose([f"p_{acts.index(b)}_{i}" for b in group], [f"in_{i}"])
        if act in starts:
            choose(["source"], [f"in_{i}"])
        if act in ends:
            choose([f"out_{i}"], ["sink"])
    nodes = [{"node_id": p, "node_kind": "place", "label": None, "initial_tokens": first, "final_tokens": last} for p, (first, last) in places.items()]
    nodes += [{"node_id": f"t_{i}", "node_kind": "transition", "label": act} for i, act in enumerate(acts)]
    nodes += [{"node_id": name, "node_kind": "transition", "label": None} for name in silent]
    return build_net(net_id, nodes, arcs)


def heuristics_net(log: DataFrame, dependency_threshold: float = 0.5, and_threshold: float = 0.65, max_activities: int = 2_000):
    """The heuristics-miner Petri net.

    An activity causes another when their dependency reaches ``dependency_threshold``. So do repetitions: an
    activity causes itself when it directly repeats, and two activities cause each other when cases go back and
    forth between them, each by the measure for such loops. Two outputs b, c of an activity a are bound together
    when (bc + cb) / (ab + ac + 1) reaches ``and_threshold``, two inputs of b likewise with
    (ac + ca) / (ab + cb + 1); otherwise they are alternatives. The counts are aggregated on Spark and collected
    (bounded by activities squared); the rest works on that small graph.
    """
    acts, count, starts, ends = footprint_counts(log, max_activities)

    def n(x, y):
        return count.get((x, y), 0)

    def dependency(x, y):
        return n(x, x) / (n(x, x) + 1) if x == y else (n(x, y) - n(y, x)) / (n(x, y) + n(y, x) + 1)

    causes = {(x, y) for (x, y) in count if dependency(x, y) >= dependency_threshold}
    for row in two_step_loops(log).where(F.col("dependency") >= dependency_threshold).select("a", "b").collect():
        if (row["a"], row["a"]) not in causes and (row["b"], row["b"]) not in causes:
            causes |= {(row["a"], row["b"]), (row["b"], row["a"])}
    outputs, inputs = {}, {}
    for a in acts:
        after, before = [b for b in acts if (a, b) in causes], [b for b in acts if (b, a) in causes]
        both_after = {(b, c) for b in after for c in after if a not in (b, c) and (n(b, c) + n(c, b)) / (n(a, b) + n(a, c) + 1) >= and_threshold}
        both_before = {(b, c) for b in before for c in before if a not in (b, c) and (n(b, c) + n(c, b)) / (n(b, a) + n(c, a) + 1) >= and_threshold}
        outputs[a], inputs[a] = _bindings(after, both_after), _bindings(before, both_before)
    return _binding_net("heuristics", outputs, inputs, starts, ends)


def heuristics_petri_net(log: DataFrame) -> DataFrame:
    """The heuristics net as rows of places, transitions and arcs, with their counts."""
    return _net_frame(log, heuristics_net(log))


def alpha_petri_net(log: DataFrame) -> DataFrame:
    """The alpha net as rows of places, transitions and arcs, with their counts."""
    return _net_frame(log, alpha_net(log))


def _net_frame(log: DataFrame, net) -> DataFrame:
    from tracemill.functions.tree import net_rows

    rows = net_rows(net)
    df = log.sparkSession.createDataFrame(
        rows, "element string, element_id string, label string, source_id string, target_id string, "
        "initial_tokens bigint, final_tokens bigint",
    )
    counts = df.agg(*[F.count(F.when(F.col("element") == k, 1)).alias(f"n_{k}s") for k in ("place", "transition", "arc")])
    return one_row_join(df, counts)
