"""Iterative graph jobs over the script-dependency edges.

Each job is a loop of joins on edge and node tables.  Every round ends by
writing its result as a table in the shared folder, so lineage stays one
round deep, a lost executor costs at most one round, and the planner knows
the real size of every input (small frontiers are broadcast, large ones are
not, see :func:`~quarry.session.join_side`).  A checkpoint would cut the lineage
too, but carries the plan's size estimate instead of the real size.  A round
follows only the nodes that the last one changed, and a loop ends when none
changed, so no limit on rounds is needed.

:func:`release_in_waves` is the loop behind most of them: it releases a node when
its last parent is released, and can gather values from parents on the way.

- :func:`dependency_waves` gives each pending script its wave.
- :func:`critical_paths` names each script's deepest unmet parent.
- :func:`obstacles` counts the stuck scripts that each obstacle alone holds back.
- :func:`rerun_plan` orders the scripts that changed files affect.
- :func:`finish_forecast` gives each script its expected start and finish, and the delay it tolerates.
- :func:`feed_impact` counts the scripts that depend on each file.
- :func:`downstream_closure` walks dependants breadth-first from root scripts.
- :func:`dependency_cycles` finds strongly connected components: it removes what
  waves can release from either end, then colours the rest with forward
  minimum labels and a backward pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.dependencies import (
    file_edges,
    missing_file_edges,
    pending_scripts,
    script_edges,
    unmet_script_edges,
)
from quarry.operators.ledger import changed_files
from quarry.operators.runs import expected_durations
from quarry.session import join_side, materialize, work_path


def release_in_waves(
    nodes: DataFrame,
    edges: DataFrame,
    path: str,
    gather: dict[str, tuple[Column, Callable[[Column, Column], Column]]] | None = None,
) -> DataFrame:
    """Every ``node`` with its ``wave``: 0 without parents, else one more than its last parent's.

    ``edges`` holds distinct (``child``, ``parent``) pairs.  A node on or behind a
    cycle, or behind a parent that is not in ``nodes``, is never released and has a
    NULL wave.  Each node keeps a counter of the parents it waits for.  A round
    lowers the counters of the children of the nodes just released, and writes
    only those still waiting, so rounds shrink.

    ``gather`` maps further columns of ``nodes`` to an aggregate over a child's newly
    released parents (their columns and ``parent``) and to a function that merges
    the node's own value with that aggregate, NULL if no parent was released.
    """
    gather = gather or {}
    spark = nodes.sparkSession
    parents = edges.groupBy(F.col("child").alias("node")).agg(F.count("*").alias("open"))
    state = nodes.join(join_side(parents, edges.count()), "node", "left")
    state = state.select("node", F.coalesce("open", F.lit(0)).alias("open"), *gather)
    state = materialize(state, f"{path}/wave=0")
    for wave in count(1):
        released = state.where("open = 0")
        n_released = released.count()
        if n_released == 0:
            break
        reached = (
            edges.join(join_side(released.withColumnRenamed("node", "parent").drop("open"), n_released), "parent")
            .groupBy(F.col("child").alias("node"))
            .agg(F.count("*").alias("_closed"), *(new.alias(f"_{name}") for name, (new, _) in gather.items()))
        )
        waiting = state.where("open > 0").join(reached, "node", "left")
        merged = [merge(F.col(name), F.col(f"_{name}")).alias(name) for name, (_, merge) in gather.items()]
        still_open = (F.col("open") - F.coalesce("_closed", F.lit(0))).alias("open")
        state = materialize(waiting.select("node", still_open, *merged), f"{path}/wave={wave}")
    released = F.col("open") == 0
    rounds = spark.read.parquet(path).where(released | (F.col("wave") == wave - 1))
    return rounds.select("node", F.when(released, F.col("wave").cast("long")).alias("wave"), *gather)


def _waiting_scripts(catalog: DataFrame, history: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """The pending scripts as ``node``, and their unmet script requirements as (``child``, ``parent``)."""
    pending = pending_scripts(catalog)
    unmet = unmet_script_edges(pending, history)
    edges = unmet.select(F.col("script_id").alias("child"), F.col("dep_id").alias("parent"))
    return pending.select(F.col("script_id").alias("node")), materialize(edges, path)


def _with_files(pending: DataFrame, catalog: DataFrame, landing: DataFrame) -> DataFrame:
    """The ``pending`` nodes whose files are all listed."""
    missing = missing_file_edges(pending_scripts(catalog), landing).select(F.col("script_id").alias("node"))
    return pending.join(missing, "node", "left_anti")


def dependency_waves(catalog: DataFrame, history: DataFrame, landing: DataFrame) -> DataFrame:
    """(script_id, wave) for every pending script; NULL wave if it can never become ready.

    Wave 0 is the ready scripts.  A script whose files are listed and whose
    unmet parents are all pending scripts with a wave gets 1 + the largest of
    those waves.  Scripts blocked by a missing file, an unknown or non-pending
    parent, or a cycle have none.
    """
    base = work_path(catalog.sparkSession, "waves")
    pending, edges = _waiting_scripts(catalog, history, f"{base}/edges")
    waves = release_in_waves(_with_files(pending, catalog, landing), edges, f"{base}/rounds")
    return pending.join(join_side(waves), "node", "left").select(F.col("node").alias("script_id"), "wave")


def critical_paths(catalog: DataFrame, history: DataFrame, landing: DataFrame) -> DataFrame:
    """(script_id, wave, next_id, first_id) for every pending script with a wave.

    ``next_id`` is the unmet parent with the largest wave (the smallest id
    among equals), NULL for a ready script.  Following it from script to script
    gives the chain of ``wave`` steps that fixes the script's wave; it ends at the
    ready script ``first_id``, the one to start with.
    """
    base = work_path(catalog.sparkSession, "critical")
    pending, edges = _waiting_scripts(catalog, history, f"{base}/edges")
    nodes = _with_files(pending, catalog, landing).select(
        "node", F.struct(F.lit(None).cast("long").alias("next_id"), F.col("node").alias("first_id")).alias("chain")
    )
    # The parents released last have the largest wave.
    deepest = F.min(F.struct(F.col("parent").alias("next_id"), F.col("chain.first_id").alias("first_id")))
    chains = {"chain": (deepest, lambda own, new: F.coalesce(new, own))}
    waves = release_in_waves(nodes, edges, f"{base}/rounds", chains).where("wave IS NOT NULL")
    return waves.select(F.col("node").alias("script_id"), "wave", "chain.next_id", "chain.first_id")


def obstacles(catalog: DataFrame, history: DataFrame, landing: DataFrame) -> DataFrame:
    """(kind, obstacle, n_direct, n_freed): what holds pending scripts back, and how many it alone holds.

    Obstacles are the missing files and the unmet scripts that are not pending.
    ``n_direct`` pending scripts list the obstacle; ``n_freed`` scripts, however far
    downstream, could run eventually if it alone were supplied.

    A script is freed by one obstacle if no other one lies upstream.  Instead of the
    set of obstacles upstream, scripts hand on only its smallest and largest member:
    NULL for none, equal for exactly one.  Scripts on or behind a cycle are never
    released, so no obstacle frees them.
    """
    base = work_path(catalog.sparkSession, "obstacles")
    pending, unmet = _waiting_scripts(catalog, history, f"{base}/unmet")
    files = missing_file_edges(pending_scripts(catalog), landing)
    parents = pending.withColumnRenamed("node", "parent")
    others = unmet.join(parents, "parent", "left_anti")
    direct = files.select(
        F.col("script_id").alias("node"), F.struct(F.lit("file").alias("kind"), F.col("file_name").alias("name")).alias("obstacle")
    ).unionByName(
        others.select(
            F.col("child").alias("node"),
            F.struct(F.lit("script").alias("kind"), F.col("parent").cast("string").alias("name")).alias("obstacle"),
        )
    )
    direct = materialize(direct, f"{base}/direct")
    own = direct.groupBy("node").agg(F.min("obstacle").alias("lowest"), F.max("obstacle").alias("highest"))
    waves = release_in_waves(
        pending.join(own, "node", "left"),
        unmet.join(parents, "parent", "left_semi"),
        f"{base}/rounds",
        {"lowest": (F.min("lowest"), F.least), "highest": (F.max("highest"), F.greatest)},
    )
    freed = waves.where("wave IS NOT NULL AND lowest = highest").groupBy(F.col("lowest").alias("obstacle")).agg(
        F.count("*").alias("n_freed")
    )
    listed = direct.groupBy("obstacle").agg(F.count("*").alias("n_direct"))
    return listed.join(freed, "obstacle", "left").select(
        "obstacle.kind", F.col("obstacle.name").alias("obstacle"), "n_direct", F.coalesce("n_freed", F.lit(0)).cast("long").alias("n_freed")
    )


def rerun_plan(catalog: DataFrame, landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """(script_id, changed_files, rerun_wave) for every script that changed files affect.

    Affected are the scripts that list a file changed since it was last
    recorded (``changed_files``, in code-point order) and all scripts downstream of
    them, whatever their status.  Scripts of ``rerun_wave`` 0 list no affected
    script; the others follow one wave after the last one they list.  It is NULL on
    or behind a cycle of affected scripts, which has no such order.
    """
    base = work_path(catalog.sparkSession, "rerun")
    readers = materialize(
        file_edges(catalog).join(changed_files(landing, ledger), "file_name", "left_semi"), f"{base}/readers"
    )
    edges = materialize(
        script_edges(catalog).select(F.col("script_id").alias("src"), F.col("dep_id").alias("dst")), f"{base}/edges"
    )
    start = readers.select(F.lit(0).cast("long").alias("root_id"), F.col("script_id").alias("node")).distinct()
    affected = join_side(_reached(start, edges, f"{base}/affected").select("node"))
    among = edges.join(affected.withColumnRenamed("node", "src"), "src", "left_semi").join(
        affected.withColumnRenamed("node", "dst"), "dst", "left_semi"
    )
    among = materialize(among.select(F.col("src").alias("child"), F.col("dst").alias("parent")), f"{base}/among")
    waves = release_in_waves(affected, among, f"{base}/rounds")
    files = readers.groupBy(F.col("script_id").alias("node")).agg(
        F.array_sort(F.collect_list("file_name")).alias("changed_files")
    )
    return waves.join(join_side(files, readers.count()), "node", "left").select(
        F.col("node").alias("script_id"),
        F.coalesce("changed_files", F.array().cast("array<string>")).alias("changed_files"),
        F.col("wave").alias("rerun_wave"),
    )


def finish_forecast(catalog: DataFrame, history: DataFrame, landing: DataFrame, run_results: DataFrame) -> DataFrame:
    """(script_id, expected_s, start_s, finish_s, slack_s) for every pending script that can run.

    Times are seconds from now.  A script starts when its last unmet parent finishes and
    takes as long as :func:`~quarry.operators.runs.expected_durations` says, or as the
    mean script if it has no run.  ``slack_s`` is the delay that it alone may have before
    the whole run ends later.

    Waves from the roots give the finish times; waves from the other end give the
    time still needed after each script.
    """
    base = work_path(catalog.sparkSession, "forecast")
    pending, edges = _waiting_scripts(catalog, history, f"{base}/edges")
    known = materialize(expected_durations(run_results), f"{base}/durations")
    usual = known.agg(F.expr("coalesce(sum(expected_s) div count(*), 0)")).scalar()
    nodes = _with_files(pending, catalog, landing).join(known.withColumnRenamed("script_id", "node"), "node", "left")
    plan = F.struct(F.coalesce("expected_s", usual).alias("expected"), F.lit(0).cast("long").alias("start"))

    def later(own: Column, start: Column) -> Column:
        return F.struct(own["expected"].alias("expected"), F.greatest(own["start"], start).alias("start"))

    longest = {"plan": (F.max(F.col("plan.start") + F.col("plan.expected")), later)}
    forward = release_in_waves(nodes.select("node", plan.alias("plan")), edges, f"{base}/forward", longest)
    runnable = materialize(
        forward.where("wave IS NOT NULL").select(
            "node", F.col("plan.expected").alias("expected_s"), F.col("plan.start").alias("start_s")
        ),
        f"{base}/runnable",
    )
    # From the other end a script waits for its children, as far as these can run.
    children = edges.select(F.col("parent").alias("child"), F.col("child").alias("parent"))
    children = children.join(runnable.select(F.col("node").alias("parent")), "parent", "left_semi")
    children = children.join(runnable.select(F.col("node").alias("child")), "child", "left_semi")
    rest = F.struct(F.col("expected_s").alias("expected"), F.lit(0).cast("long").alias("start"))
    backward = release_in_waves(
        runnable.select("node", rest.alias("plan")), materialize(children, f"{base}/children"), f"{base}/backward", longest
    )
    end = runnable.agg(F.max(F.col("start_s") + F.col("expected_s"))).scalar()
    finish = F.col("start_s") + F.col("expected_s")
    return runnable.join(backward.select("node", F.col("plan.start").alias("_after")), "node").select(
        F.col("node").alias("script_id"),
        "expected_s",
        "start_s",
        finish.alias("finish_s"),
        (end - finish - F.col("_after")).alias("slack_s"),
    )


# Theta sketches of 2^12 hashes: exact up to 4096 scripts, beyond it a standard error of 1.6%.
THETA_LG_K = 12


def feed_impact(catalog: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    """(file_name, n_direct, n_all): how many catalog scripts list each file, and how many depend on it at all.

    A script depends on the files that it or any script upstream of it lists.  Each
    script carries a sketch of the set of scripts downstream of it, itself included, instead of
    the set.  Waves hand on each sketch once, when it is complete.  Only scripts on or behind
    cycles are left then; for them, a round hands on the sketches that grew.  Uniting a set with
    itself changes nothing, so cycles and several paths to a script do no harm.
    """
    base = work_path(catalog.sparkSession, "impact")
    edges = materialize(catalog_edges(catalog), f"{base}/edges")
    own = catalog.groupBy(F.col("script_id").alias("node")).agg(F.theta_sketch_agg("script_id", lg_k).alias("readers"))

    def unite(known: Column, offer: Column) -> Column:
        return F.when(offer.isNull(), known).otherwise(F.theta_union(known, offer, lg_k))

    waves = release_in_waves(
        own,
        edges.select(F.col("dst").alias("child"), F.col("src").alias("parent")),
        f"{base}/waves",
        {"readers": (F.theta_union_agg("readers", lg_k), unite)},
    )
    complete = waves.where("wave IS NOT NULL").select("node", "readers")
    left = waves.where("wave IS NULL").select("node", "readers", F.lit(True).alias("grown"))
    state = materialize(left, f"{base}/0")
    for i in count(1):
        grown = state.where("grown")
        if grown.isEmpty():
            break
        offered = (
            edges.join(grown.select(F.col("node").alias("src"), "readers"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.theta_union_agg("readers", lg_k).alias("_offer"))
        )
        united = unite(F.col("readers"), F.col("_offer"))
        merged = state.join(offered, "node", "left").select("node", F.col("readers").alias("_old"), united.alias("readers"))
        more = F.theta_sketch_estimate("readers") > F.theta_sketch_estimate("_old")
        state = materialize(merged.select("node", "readers", more.alias("grown")), f"{base}/{i}")
    state = complete.unionByName(state.select("node", "readers"))
    listed = file_edges(catalog).join(state.withColumnRenamed("node", "script_id"), "script_id")
    return listed.groupBy("file_name").agg(
        F.count("*").alias("n_direct"), F.theta_sketch_estimate(F.theta_union_agg("readers", lg_k)).alias("n_all")
    )


def catalog_edges(catalog: DataFrame) -> DataFrame:
    """Distinct (src, dst) edges from a script to each listed upstream id that is a catalog script."""
    known = catalog.select(F.col("script_id").alias("dep_id"))
    return (
        script_edges(catalog)
        .join(known, "dep_id", "left_semi")
        .select(F.col("script_id").alias("src"), F.col("dep_id").alias("dst"))
        .distinct()
    )


def _reached(start: DataFrame, edges: DataFrame, path: str) -> DataFrame:
    """(root_id, node, distance) of all that ``start`` (root_id, node) reaches against the edges, itself included.

    Round d joins the pairs first reached at distance d - 1 with the edges into
    them and keeps those not reached before.  Each distance is its own partition.
    """
    frontier = materialize(start, f"{path}/distance=0")
    n_reached = 0
    for distance in count(1):
        reached = start.sparkSession.read.parquet(path)
        n_new = frontier.count()
        if n_new == 0:
            return reached
        n_reached += n_new
        last = join_side(frontier.withColumnRenamed("node", "dst"), n_new)
        step = edges.join(last, "dst").select("root_id", F.col("src").alias("node"))
        known = join_side(reached.select("root_id", "node"), n_reached)
        new = step.distinct().join(known, ["root_id", "node"], "left_anti")
        frontier = materialize(new, f"{path}/distance={distance}")


def downstream_closure(catalog: DataFrame, roots: Iterable[int] = (1,)) -> DataFrame:
    """(root_id, script_id, distance) for every catalog script that reaches a root, all roots at once."""
    spark = catalog.sparkSession
    base = work_path(spark, "closure")
    # Edges to every listed id: a root need not be a catalog script itself.
    listed = script_edges(catalog).select(F.col("script_id").alias("src"), F.col("dep_id").alias("dst")).distinct()
    edges = materialize(listed, f"{base}/edges")
    root_ids = spark.createDataFrame([(int(r),) for r in roots], "root_id long").distinct()
    reached = _reached(root_ids.select("root_id", F.col("root_id").alias("node")), edges, f"{base}/reached")
    return reached.where("distance > 0").select(
        "root_id", F.col("node").alias("script_id"), F.col("distance").cast("long").alias("distance")
    )


def _between_cycles(edges: DataFrame, path: str) -> DataFrame:
    """The (src, dst) edges that lie on a cycle or on a way from one cycle to another.

    Waves from one end release every node that is not on or behind a cycle;
    waves from the other end do the same with what is left.
    """
    for i, (child, parent) in enumerate((("src", "dst"), ("dst", "src"))):
        nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        directed = edges.select(F.col(child).alias("child"), F.col(parent).alias("parent"))
        left = release_in_waves(nodes, directed, f"{path}/waves{i}").where("wave IS NULL").select("node")
        for end in ("src", "dst"):
            edges = edges.join(left.withColumnRenamed("node", end), end, "left_semi")
        edges = materialize(edges.select("src", "dst"), f"{path}/left{i}")
    return edges


def _spread_smallest(labels: DataFrame, edges: DataFrame, path: str) -> DataFrame:
    """Give every node the smallest label that reaches it along ``edges`` within its colour.

    ``labels`` holds (node, colour, label), ``edges`` (src, dst).  Only labels changed in the last round spread on.
    """
    state = materialize(labels.withColumn("changed", F.col("label").isNotNull()), f"{path}/0")
    for i in count(1):
        changed = state.where("changed")
        if changed.isEmpty():
            return state.drop("changed")
        offered = (
            edges.join(changed.select(F.col("node").alias("src"), "colour", "label"), "src")
            .groupBy(F.col("dst").alias("node"), "colour")
            .agg(F.min("label").alias("offer"))
        )
        better = F.coalesce(F.col("offer") < F.col("label"), F.col("offer").isNotNull())
        state = materialize(
            state.join(offered, ["node", "colour"], "left").select(
                "node", "colour", F.least("label", "offer").alias("label"), better.alias("changed")
            ),
            f"{path}/{i}",
        )


def dependency_cycles(catalog: DataFrame) -> DataFrame:
    """(script_id, group_id, group_size) for scripts on a dependency cycle.

    A group is a strongly connected component of two or more scripts, or one
    script that lists itself; group_id is its smallest script id.

    Each pass colours the nodes left on or between cycles with the smallest id
    that reaches them (forward labels), then keeps, per colour, the nodes that
    reach the colour's own node inside that colour (backward labels): those
    form the component of that node.  Found components leave the graph and
    the pass repeats until no edge is left.
    """
    spark = catalog.sparkSession
    base = work_path(spark, "cycles")
    edges = materialize(catalog_edges(catalog), f"{base}/edges")
    found = spark.createDataFrame([], "script_id long, group_id long, group_size long")
    for i in count():
        here = f"{base}/pass{i}"
        edges = _between_cycles(edges, f"{here}/trim")
        if edges.isEmpty():
            return found
        nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        start = nodes.select("node", F.lit(0).cast("long").alias("colour"), F.col("node").alias("label"))
        forward = _spread_smallest(start, edges, f"{here}/forward")
        # Backward pass: from each colour's own node, follow edges in reverse within the colour.
        seeds = forward.select(
            "node", F.col("label").alias("colour"), F.when(F.col("node") == F.col("label"), F.col("node")).alias("label")
        )
        reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        backward = _spread_smallest(seeds, reverse, f"{here}/backward")
        members = materialize(backward.where("label = colour").select("node", "colour"), f"{here}/members")
        sizes = members.groupBy("colour").agg(F.count("*").alias("group_size"))
        loops = edges.where("src = dst").select(F.col("src").alias("node"), F.lit(True).alias("loop"))
        groups = members.join(sizes, "colour").join(loops, "node", "left").where("group_size > 1 OR loop")
        groups = groups.select(F.col("node").alias("script_id"), F.col("colour").alias("group_id"), "group_size")
        groups.write.mode("append").parquet(f"{base}/groups")
        found = spark.read.parquet(f"{base}/groups")
        for end in ("src", "dst"):
            edges = edges.join(members.select(F.col("node").alias(end)), end, "left_anti")
