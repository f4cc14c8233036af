"""Evening out potential and call workload by moving few prescribers, and those known least.

Every round works on whole regions, whatever their size. A rep above an even share offers just the
surplus, starting with the prescribers who relieve most for the relationship that they cost. The
offers and the other reps' shortfalls are each laid end to end and matched by place. A match becomes
a move if it brings the two territories closer by more than that relationship is worth.

Progress is judged rep by rep: a region goes on as long as one rep above tolerance finds relief.
Late rounds concern few reps, so loads and offers are carried over, and only those that a round has
changed are worked out again.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from rxfield.concurrency import run_concurrently
from rxfield.measures import join_totals
from rxfield.operators.joins import salted_left_join, union_all, with_group_aggregates
from rxfield.operators.ordering import interval_lookup, with_position
from rxfield.schemas import MAX_SCORE, MIN_SCORE
from rxfield.sources.scratch import materialise, temporary_steps

_MEASURES = {
    "potential": f"least(greatest(potential_score, {MIN_SCORE}), {MAX_SCORE})",
    "workload": "call_count",
}
# Loads are whole numbers, this many to an even territory, so that no sum depends on its order.
_BALANCED_LOAD = 10**9
# The least gap between two territories, as a share of an even one, that is worth a move.
_MIN_GAP = 0.02
# What a move costs grows with the rep's own calls; a second move breaks no further relationship.
_MOVE_COST = "if(rep_id = old_rep_id, 1 + log1p(own_calls), 0.1D)"


def rebalance(
    reps: DataFrame, hcps: DataFrame, calls: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Every prescriber with their present and proposed rep.

    A rep at most ``tolerance`` above an even share of both measures keeps their whole panel.
    ``region`` is the rep's; prescribers without one stay where they are.
    """
    with temporary_steps() as keep:
        staff = materialise(reps.select("rep_id", "region").dropna())
        listed = _build_accounts(hcps, calls)
        everyone = keep(salted_left_join(listed, staff, ["rep_id"], spread_by="hcp_id"))
        accounts = materialise(_with_loads(everyone.dropna(subset="region"), staff))
        fresh = staff.selectExpr(
            "*",
            "false AS is_above",
            "bigint(NULL) AS lowest",
            "0 AS idle",
            "false AS is_stuck",
            "true AS has_changed",
        )
        teams = _find_unconverged_regions(_with_excess(fresh, accounts), tolerance)
        teams = teams.withColumn("is_overloaded", col("is_above"))
        offers = materialise(_select_move_candidates(accounts, teams, tolerance))
        while not offers.isEmpty():
            agreed = materialise(_select_moves(offers, teams))
            steps = [
                partial(materialise, _apply_moves_to_accounts(agreed, accounts)),
                partial(
                    _find_unconverged_regions,
                    _apply_moves_to_teams(agreed, teams),
                    tolerance,
                ),
            ]
            accounts, teams = run_concurrently(reps.sparkSession, steps)
            standing = offers.join(
                teams.filter("NOT has_changed"), "rep_id", "left_semi"
            )
            renewed = _select_move_candidates(
                accounts, teams.filter("has_changed"), tolerance
            )
            offers = materialise(standing.unionByName(renewed).hint("rebalance"))
        moves = keep(
            accounts.filter("rep_id <> old_rep_id").selectExpr(
                "hcp_id", "rep_id AS taker"
            )
        )
    return everyone.join(moves, "hcp_id", "left").selectExpr(
        "hcp_id",
        "region",
        "potential_score",
        "call_count",
        "rep_id AS old_rep_id",
        "coalesce(taker, rep_id) AS new_rep_id",
        "taker IS NOT NULL AS is_moved",
    )


def _build_accounts(hcps: DataFrame, calls: DataFrame) -> DataFrame:
    """Prescribers with their rep, all their calls, and those made by that rep."""
    per_caller = calls.groupBy("hcp_id", "rep_id").agg(count("*").alias("own_calls"))
    per_hcp = per_caller.groupBy("hcp_id").agg(F.sum("own_calls").alias("call_count"))
    accounts = hcps.selectExpr("hcp_id", "potential_score", "assigned_rep_id AS rep_id")
    return join_totals(
        join_totals(accounts, per_hcp, "hcp_id"), per_caller, "hcp_id", "rep_id"
    )


def _with_loads(accounts: DataFrame, staff: DataFrame) -> DataFrame:
    """Each prescriber's measures as parts of an even territory.

    One who exceeds a mean territory alone counts as a whole one, and the others share the rest.
    """
    amounts = accounts.withColumns({name: expr(sql) for name, sql in _MEASURES.items()})
    totals = amounts.groupBy("region").agg(
        *(F.sum(m).alias(f"all_{m}") for m in _MEASURES)
    )
    regions = (
        staff.groupBy("region").agg(count("*").alias("reps")).join(totals, "region")
    )
    even = "try_divide(sum({m}) FILTER (WHERE NOT {outsized}), max(reps) - count_if({outsized}))"
    evens = {
        f"even_{m}": expr(even.format(m=m, outsized=f"{m} * reps > all_{m}"))
        for m in _MEASURES
    }
    in_regions = salted_left_join(amounts, regions, ["region"], spread_by="hcp_id")
    share = "if({m} = 0, 0, least(try_divide({m}, even_{m}), 1))"
    return with_group_aggregates(
        in_regions, ["region"], evens, spread_by="hcp_id"
    ).selectExpr(
        "hcp_id",
        "rep_id",
        "rep_id AS old_rep_id",
        "own_calls",
        *(f"bigint({_BALANCED_LOAD} * {share.format(m=m)}) AS {m}" for m in _MEASURES),
    )


def _with_excess(staff: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add each rep's ``excess`` over an even territory."""
    loads = accounts.groupBy("rep_id").agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
    excess = struct(*((col(name) - _BALANCED_LOAD).alias(name) for name in _MEASURES))
    return (
        join_totals(staff, loads, "rep_id")
        .withColumn("excess", excess)
        .drop(*_MEASURES)
    )


def _apply_moves_to_accounts(moves: DataFrame, accounts: DataFrame) -> DataFrame:
    """The accounts, with each moved one in the hands of its taker."""
    moved = accounts.join(moves.select("hcp_id", "taker"), "hcp_id", "left")
    return moved.withColumn("rep_id", coalesce("taker", "rep_id")).drop("taker")


def _apply_moves_to_teams(moves: DataFrame, teams: DataFrame) -> DataFrame:
    """Shift each rep's ``excess`` by what they gave and took; such a rep ``has_changed``."""
    sides = "inline(array(struct(rep_id AS rep, -1 AS sign), struct(taker AS rep, 1 AS sign)))"
    shifts = (
        moves.selectExpr(sides, *_MEASURES)
        .groupBy(col("rep").alias("rep_id"))
        .agg(
            struct(*(expr(f"sum(sign * {m}) AS {m}") for m in _MEASURES)).alias("shift")
        )
    )
    excess = struct(
        *(expr(f"excess.{m} + coalesce(shift.{m}, 0) AS {m}") for m in _MEASURES)
    )
    return (
        teams.join(shifts, "rep_id", "left")
        .withColumns({"excess": excess, "has_changed": isnotnull("shift")})
        .drop("shift")
    )


def _find_unconverged_regions(teams: DataFrame, tolerance: float) -> DataFrame:
    """The regions in which a rep above tolerance has just found relief, or has a measure to try.

    Relief is a new ``lowest`` surplus, a whole number, so moves that go in circles come to an end.
    ``idle`` counts the attempts since. After every other one, a rep above tolerance in both
    measures ``is_stuck``. A rep who gets stuck or free ``has_changed`` too.
    """
    excesses = [col("excess")[name] for name in _MEASURES]
    surplus = sum(greatest(excess, lit(0)) for excess in excesses)
    is_above = greatest(*excesses) > tolerance * _BALANCED_LOAD
    lowest = least("lowest", when(col("is_above") | is_above, surplus))
    idle = when(lowest.eqNullSafe(col("lowest")), col("idle") + 1).otherwise(0)
    is_stuck = (idle % 2 == 1) & (least(*excesses) > tolerance * _BALANCED_LOAD)
    has_changed = col("has_changed") | (is_stuck != col("is_stuck"))
    progress = {
        "is_above": is_above,
        "lowest": lowest,
        "idle": idle,
        "is_stuck": is_stuck,
    }
    teams = materialise(teams.withColumns({**progress, "has_changed": has_changed}))
    regions = (
        teams.filter("idle = 0 OR (idle = 1 AND is_stuck)").select("region").distinct()
    )
    return teams.join(materialise(regions), "region", "left_semi")


def _select_move_candidates(
    accounts: DataFrame, teams: DataFrame, tolerance: float
) -> DataFrame:
    """The prescribers who make up each rep's surplus, in the measure in which it is larger.

    A rep above tolerance in both starts with workload, as called prescribers take potential along,
    and looks to potential alone when stuck.
    """
    workload_first = (
        f"excess.workload > least(excess.potential, {tolerance * _BALANCED_LOAD}D)"
    )
    donors = teams.selectExpr(
        "rep_id",
        "region",
        "is_overloaded",
        "is_stuck",
        "excess",
        f"({workload_first}) <> is_stuck AS by_workload",
    ).withColumn("surplus", expr("if(by_workload, excess.workload, excess.potential)"))
    # Written down, a few donors are known to be few, and the accounts need no shuffle to meet them.
    donors = materialise(donors.filter(col("surplus") > _MIN_GAP * _BALANCED_LOAD))
    relief = f"if(is_stuck, double(amount) * surplus, {_dot_product_sql('', 'excess.')}) - {_dot_product_sql('', '')} / 2"
    candidates = (
        accounts.join(donors, "rep_id")
        .selectExpr(
            "*",
            "if(by_workload, workload, potential) AS amount",
            f"{_MOVE_COST} AS cost",
        )
        .withColumn("merit", expr(f"({relief}) / cost"))
        .filter("(is_overloaded OR rep_id <> old_rep_id) AND amount > 0 AND merit > 0")
    )
    ranked = with_position(
        candidates, [desc("merit"), "hcp_id"], ["rep_id"], weight="amount"
    )
    return ranked.filter("running_weight - amount / 2 < surplus").select(
        "hcp_id",
        "rep_id",
        "region",
        "by_workload",
        "amount",
        "cost",
        "excess",
        *_MEASURES,
    )


def _select_moves(offers: DataFrame, teams: DataFrame) -> DataFrame:
    """The offered prescribers who should move, each with their measures, rep and ``taker``.

    Both sides are ordered by how purely they are about the one measure, so that a rep who lacks
    only potential gets prescribers with few calls, and the other way round.
    """
    own = "if(by_workload, excess.workload, excess.potential)"
    other = "if(by_workload, excess.potential, excess.workload)"
    shortfalls = (
        teams.withColumn("by_workload", explode(lit([False, True])))
        .selectExpr("*", f"-{own} AS amount", "struct(rep_id, excess) AS taker")
        .filter("amount > 0")
        .withColumn("purity", expr(f"(amount + {other}) / (amount + abs({other}))"))
        .select("region", "by_workload", "amount", "purity", "rep_id", "taker")
    )
    offered = offers.withColumn("purity", expr("amount / (potential + workload)"))
    sides = union_all([offered, shortfalls]).withColumn("is_offer", isnull("taker"))
    market = ["region", "by_workload"]
    order = [desc("purity"), "hcp_id", "rep_id"]
    placed = with_position(
        sides, order, [*market, "is_offer"], weight="amount"
    ).withColumn(
        "place",
        expr("(running_weight - if(is_offer, amount / 2, amount)) / group_weight"),
    )
    placed = materialise(placed.select(*offers.columns, "taker", "is_offer", "place"))
    points = placed.filter("is_offer").select(*offers.columns, "place")
    matched = interval_lookup(
        points, placed.filter("NOT is_offer"), "place", "taker", market
    )
    gain = f"{_dot_product_sql('', 'excess.')} - {_dot_product_sql('', 'taker.excess.')} - {_dot_product_sql('', '')}"
    worthwhile = matched.filter(
        f"{gain} > {_MIN_GAP * _BALANCED_LOAD}D * (potential + workload) * cost"
    )
    return worthwhile.dropna(subset="hcp_id").selectExpr(
        "hcp_id", "rep_id", "taker.rep_id AS taker", *_MEASURES
    )


def _dot_product_sql(left: str, right: str) -> str:
    """SQL for the inner product of two sets of measures, each given by its columns' prefix."""
    return (
        f"({' + '.join(f'double({left}{name}) * {right}{name}' for name in _MEASURES)})"
    )
