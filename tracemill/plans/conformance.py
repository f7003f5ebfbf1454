"""Conformance jobs: the claim log against the reference nets in ``net_nodes``/``net_arcs``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.operators import conformance as conf
from tracemill.operators import inductive
from tracemill.operators.nets import discover_petri_net, net_layout
from tracemill.functions.tree import tree_to_net
from tracemill.plans.claims import claims
from tracemill.sources.nets import collect_nets, read_nets

HAPPY_PATH_NET = "claims_happy_path"
NORMATIVE_NET = "claims_normative"


def token_replay_happy_path(spark, data_dir) -> DataFrame:
    """Token replay of every claim case on the happy-path net, per case."""
    net = read_nets(spark, data_dir)[HAPPY_PATH_NET]
    return conf.token_replay_cases(claims(spark, data_dir), net)


def token_replay_normative(spark, data_dir) -> DataFrame:
    """Token replay of every claim case on the normative net with silent steps, per case."""
    net = read_nets(spark, data_dir)[NORMATIVE_NET]
    return conf.token_replay_cases(claims(spark, data_dir), net)


def token_replay_discovered(spark, data_dir) -> DataFrame:
    """Token replay of every claim case on the net that the inductive miner finds in the whole log (noise 0)."""
    log = claims(spark, data_dir)
    tree = inductive.collect_trees(inductive.discover_log_tree(log, 0.0, model_id="claims_discovered"))
    return conf.token_replay_cases(log, tree_to_net(tree["claims_discovered"], "claims_discovered"))


def token_replay_summary(spark, data_dir) -> DataFrame:
    """Cases, fitting cases and mean replay fitness on the happy-path net."""
    return conf.fitness_summary(token_replay_happy_path(spark, data_dir))


def alignment_fitness(spark, data_dir) -> DataFrame:
    """Optimal alignment cost and fitness of every case against each reference net."""
    log = claims(spark, data_dir)
    nets = read_nets(spark, data_dir)
    parts = [conf.alignment_cases(log, nets[k]) for k in sorted(nets)]
    return reduce(DataFrame.unionByName, parts)


def diagnose_deviations(spark, data_dir) -> DataFrame:
    """For every claim case, the steps it skipped and those it added, against the normative net."""
    return conf.case_alignments(claims(spark, data_dir), read_nets(spark, data_dir)[NORMATIVE_NET])


def alignment_summary(spark, data_dir) -> DataFrame:
    """Per reference net: cases, fitting cases and mean alignment fitness."""
    return conf.fitness_summary(alignment_fitness(spark, data_dir), ("net_id",))


def net_precision(spark, data_dir) -> DataFrame:
    """How much of the behaviour that each reference net allows the claim log shows."""
    log = claims(spark, data_dir)
    nets = read_nets(spark, data_dir)
    return reduce(DataFrame.unionByName, [conf.net_precision(log, nets[k]) for k in sorted(nets)])


def compare_miners(spark, data_dir) -> DataFrame:
    """Nets that four miners find in the claim log: their size, mean replay fitness and precision."""
    log = claims(spark, data_dir)
    rows = []
    for name, algorithm, noise in (("inductive", "inductive", 0.0), ("inductive_noise", "inductive", 0.2), ("heuristics", "heuristics", 0.0), ("alpha", "alpha", 0.0)):
        net = collect_nets(*net_layout(discover_petri_net(log, algorithm, noise, name)))[name]
        size = {"n_places": len(net.places), "n_transitions": len(net.transitions), "n_arcs": sum(map(len, [*net.pre, *net.post]))}
        fitness = conf.fitness_summary(conf.token_replay_cases(log, net)).withColumn("net_id", F.lit(name))
        found = fitness.join(conf.net_precision(log, net), "net_id")
        rows.append(found.select("net_id", *[F.lit(n).cast("long").alias(c) for c, n in size.items()], "num_cases", "num_fit_cases", "mean_trace_fitness", "precision"))
    return reduce(DataFrame.unionByName, rows)


def deviating_variants(spark, data_dir) -> DataFrame:
    """The ten sequences losing most alignment fitness on the normative net, weighted by cases."""
    net = read_nets(spark, data_dir)[NORMATIVE_NET]
    return conf.deviating_variants(claims(spark, data_dir), net, 10)


def conformance_workflow(spark, data_dir) -> DataFrame:
    """Discover a net from the claim log (inductive miner, noise 0.2), replay and align the log on it.

    Returns the ten deviating variants that lose most fitness, weighted by their
    cases, with both fitness measures and the log-wide summary of each.
    """
    log = claims(spark, data_dir)
    tree = inductive.discover_log_tree(log, 0.2, model_id="claims_discovered")
    net = tree_to_net(inductive.collect_trees(tree)["claims_discovered"], "claims_discovered")
    return conf.conformance_report(log, net, 10)
