"""Queries on a game's creature roster: descriptions, type membership and battle outcomes.

Damage per hit is constant, so the winner is computed by division without simulating turns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    get,
    inline,
    sort_array,
    struct,
    when,
)

from tabwright.execution import materialize, new_scratch_path
from tabwright.functions.categories import recode
from tabwright.functions.columns import require_columns
from tabwright.functions.numeric import ceil_divide, net_amount, scale_by_category
from tabwright.functions.text import format_label, join_names
from tabwright.operators.joins import choose_join_strategy
from tabwright.operators.ordering import number_rows, top_k_with_ties
from tabwright.operators.profile import total
from tabwright.sources.runs import JobRun
from tabwright.sources.tables import Source, read_source, read_table, table_path

KEY = "creature_id"
STATS = ("hp", "attack", "defense", "speed")
# Attack multiplier by type. Unlisted types get no bonus.
TYPE_BONUS = {"Fire": 1.5, "Water": 1.3, "Electric": 1.4}
# Card description template: name, type, the four stats and the legendary flag.
CARD_FORMAT = "%s (%s) - HP: %s, Atk: %s, Def: %s, Speed: %s, Legendary: %s"
NUM_EXAMPLES = 5
# 1-based roster positions of the creatures in the roster job's example matchup.
EXAMPLE_MATCHUP_POSITIONS = {"left": 4, "right": 7}


def _attack_power() -> Column:
    return scale_by_category(col("attack"), col("type_1"), TYPE_BONUS)


def _fighter_struct() -> Column:
    """Build a struct of a creature's ID, name and battle stats for one side of a matchup."""
    hp = col("hp").cast("long").alias("hp")
    return struct(KEY, "name", hp, _attack_power().alias("power"), "defense", "speed")


def with_battle_outcome(pairs: DataFrame) -> DataFrame:
    """Add damage columns, ``outcome``, ``winner`` and ``hits`` for ``left`` versus ``right``.

    The side that needs fewer hits wins. Ties go to the faster side, then to the left side.
    """
    left, right = col("left"), col("right")
    stats = [
        side[name]
        for side in (left, right)
        for name in ("hp", "power", "defense", "speed")
    ]
    has_stats = sum(stats[1:], stats[0]).isNotNull()

    def hits_to_defeat(target: Column, damage_col: str) -> Column:
        return when(col(damage_col) > 0, ceil_divide(target["hp"], col(damage_col)))

    left_hits = col("left_hits")
    right_hits = col("right_hits")
    left_wins_if_first = when(left["speed"] >= right["speed"], left_hits <= right_hits)
    outcome = (
        when(~has_stats, "unknown")
        .when((left["hp"] <= 0) | (right["hp"] <= 0), "no_contest")
        .when(left_hits.isNull() & right_hits.isNull(), "stalemate")
        .when(
            right_hits.isNull() | left_wins_if_first.otherwise(left_hits < right_hits),
            "left",
        )
        .otherwise("right")
    )
    return (
        pairs.withColumn(
            "left_damage", when(has_stats, net_amount(left["power"], right["defense"]))
        )
        .withColumn(
            "right_damage", when(has_stats, net_amount(right["power"], left["defense"]))
        )
        .withColumn("left_hits", hits_to_defeat(right, "left_damage"))
        .withColumn("right_hits", hits_to_defeat(left, "right_damage"))
        .withColumn("outcome", outcome)
        .withColumn("winner", recode(col("outcome"), {"left": left, "right": right}))
        .withColumn(
            "hits", recode(col("outcome"), {"left": left_hits, "right": right_hits})
        )
    )


def resolve_matchups(matchups: DataFrame, creatures: DataFrame) -> DataFrame:
    """Compute the outcome of each matchup. A hot creature ID does not cause join skew."""
    fighters = creatures.select(KEY, _fighter_struct().alias("fighter"))
    pairs = matchups
    join_fn = choose_join_strategy(fighters)
    for side in ("left", "right"):
        pairs = join_fn(pairs, fighters.toDF(f"{side}_id", side), [f"{side}_id"])
    return with_battle_outcome(pairs).select(
        *matchups.columns,
        "left_damage",
        "right_damage",
        "outcome",
        col("winner")[KEY].alias("winner_id"),
        col("winner.name").alias("winner_name"),
        "hits",
    )


def number_creatures_by_type(creatures: DataFrame) -> DataFrame:
    """Assign row numbers within each type without collecting its members into an array."""
    numbered = number_rows(creatures.select(KEY, "type_1", "name"), ["type_1"], KEY)
    members = numbered.withColumnsRenamed(
        {"row_no": "member_no", "group_size": "n_members"}
    )
    return members.withColumn("first_five", col("member_no") <= NUM_EXAMPLES)


def creature_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creature's one-line description and attack power, including its type bonus."""
    legendary = recode(col("legendary"), {True: "True", False: "False"})
    description = format_label(
        CARD_FORMAT, *map(col, ("name", "type_1", *STATS)), legendary
    )
    creatures = read_table(spark, data_dir, "creatures")
    return creatures.select(
        KEY, description.alias("description"), _attack_power().alias("power")
    )


def creature_type_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the members of each type in roster order and flag the first five."""
    return number_creatures_by_type(read_table(spark, data_dir, "creatures"))


def matchup_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the damage per hit, outcome and winner of each matchup."""
    matchups = read_table(spark, data_dir, "matchups")
    return resolve_matchups(matchups, read_table(spark, data_dir, "creatures"))


def creature_win_ranking(
    spark: SparkSession, data_dir: str, top_k: int = 20
) -> DataFrame:
    """Return the ``top_k`` creatures by wins across all matchups, including ties."""
    outcome = col("outcome")
    results = [
        struct(
            col(f"{side}_id").alias(KEY),
            recode(outcome, {side: 1, opponent: 0}).alias("won"),
        )
        for side, opponent in (("left", "right"), ("right", "left"))
    ]
    win_loss_counts = materialize(
        matchup_winners(spark, data_dir)
        .select(inline(array(*results)))
        .groupBy(KEY)
        .agg(F.sum("won").alias("wins"), F.sum(1 - col("won")).alias("losses"))
        .filter(col("wins") > 0)
    )
    win_rate = (col("wins") / (col("wins") + col("losses"))).alias("win_rate")
    return (
        top_k_with_ties(win_loss_counts, "wins", top_k)
        .join(read_table(spark, data_dir, "creatures"), KEY)
        .select(
            KEY,
            "name",
            "type_1",
            "wins",
            "losses",
            win_rate,
            col("rank").alias("win_rank"),
        )
    )


def _first_fighters_subquery(creatures: DataFrame, limit: int) -> Column:
    """Build a scalar subquery returning an array of the first ``limit`` fighters in roster order."""
    first_creatures = creatures.orderBy(KEY).limit(limit)
    return first_creatures.agg(sort_array(collect_list(_fighter_struct()))).scalar()


def run_creature_roster(
    spark: SparkSession, source: str | Source, output: str
) -> DataFrame:
    """Write all names grouped by type, and return a one-row summary of the roster.

    The summary lists the first five Fire creatures and the winner of a matchup between the
    fourth and seventh creatures in the roster.
    """
    column_types = {"name": "string", "type_1": "string", **dict.fromkeys(STATS, "int")}
    run = JobRun(spark, output)
    creatures = read_source(spark, run.quarantining(source), KEY, column_types)
    require_columns(creatures, [KEY, *column_types])
    run.write_table("type_members", number_creatures_by_type(creatures))

    fire_examples = _first_fighters_subquery(
        creatures.filter(col("type_1") == "Fire"), NUM_EXAMPLES
    )
    sides = {
        side: get("opening", position - 1)
        for side, position in EXAMPLE_MATCHUP_POSITIONS.items()
    }
    roster_stats = (
        creatures.groupBy("type_1")
        .count()
        .agg(total("count").alias("n_creatures"), count("*").alias("n_types"))
        .withColumn("fire_examples", join_names(fire_examples["name"]))
        .withColumn(
            "opening",
            _first_fighters_subquery(
                creatures, max(EXAMPLE_MATCHUP_POSITIONS.values())
            ),
        )
    )
    name_cols = [
        col(f"{side}.name").alias(f"{side}_name") for side in (*sides, "winner")
    ]
    with_outcome = with_battle_outcome(materialize(roster_stats).withColumns(sides))
    summary = with_outcome.select("n_creatures", "n_types", "fire_examples", *name_cols)
    run.write_report("summary", summary)
    run.finish()
    return summary


def creature_roster_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``run_creature_roster`` on the creature table in ``data_dir``."""
    source = table_path(data_dir, "creatures")
    return run_creature_roster(
        spark, source, output or new_scratch_path(spark, "roster")
    )
