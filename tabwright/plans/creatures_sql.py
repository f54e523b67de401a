"""DuckDB SQL for the creature roster queries."""

from tabwright.plans.sql import format_each

_WITH_FIGHTERS = """
WITH fighters AS (
    SELECT *, trunc(attack * CASE type_1 WHEN 'Fire' THEN 1.5 WHEN 'Water' THEN 1.3
                             WHEN 'Electric' THEN 1.4 ELSE 1 END::DOUBLE)::BIGINT AS power
    FROM creatures)"""

_CARD_FIELDS = ("name", "type_1", "hp", "attack", "defense", "speed")


def _build_outcomes_sql(matchups_table: str) -> str:
    return f"""
    WITH able AS (
        SELECT * FROM fighters WHERE COLUMNS('^(hp|attack|defense|speed)$') IS NOT NULL),
    fights AS (
        SELECT p.*, l.name AS left_name, r.name AS right_name, l.hp > 0 AND r.hp > 0 AS alive,
               (l.power - r.defense + abs(l.power - r.defense)) // 2 AS left_damage,
               (r.power - l.defense + abs(r.power - l.defense)) // 2 AS right_damage,
               coalesce(ceil(r.hp / nullif(left_damage, 0)), 'inf'::DOUBLE) AS left_hits,
               coalesce(ceil(l.hp / nullif(right_damage, 0)), 'inf'::DOUBLE) AS right_hits,
               CASE WHEN left_damage IS NULL THEN 'unknown' WHEN NOT alive THEN 'no_contest'
                    WHEN left_damage + right_damage = 0 THEN 'stalemate'
                    WHEN left_hits < right_hits OR left_hits = right_hits AND l.speed >= r.speed
                    THEN 'left' ELSE 'right' END AS outcome
        FROM {matchups_table} p LEFT JOIN able l ON l.creature_id = left_id
                       LEFT JOIN able r ON r.creature_id = right_id)
    SELECT matchup_id, left_id, right_id, left_damage, right_damage, outcome,
           CASE outcome WHEN 'left' THEN left_id WHEN 'right' THEN right_id END AS winner_id,
           CASE outcome WHEN 'left' THEN left_name WHEN 'right' THEN right_name END AS winner_name,
           CASE outcome WHEN 'left' THEN left_hits WHEN 'right' THEN right_hits END::BIGINT AS hits
    FROM fights"""


CREATURE_CARDS = f"""{_WITH_FIGHTERS}
SELECT creature_id,
       printf('%s (%s) - HP: %s, Atk: %s, Def: %s, Speed: %s, Legendary: %s',
              {format_each("coalesce({0}::VARCHAR, 'nan')", _CARD_FIELDS)},
              CASE legendary WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'nan' END)
           AS description, power
FROM fighters"""

CREATURE_TYPE_MEMBERS = """
SELECT creature_id, type_1, name,
       row_number() OVER (PARTITION BY type_1 ORDER BY creature_id) AS member_no,
       count(*) OVER (PARTITION BY type_1) AS n_members, member_no <= 5 AS first_five
FROM creatures"""

MATCHUP_WINNERS = f"{_WITH_FIGHTERS} SELECT * FROM ({_build_outcomes_sql('matchups')})"

CREATURE_WIN_RANKING = f"""{_WITH_FIGHTERS},
decided AS (SELECT * FROM ({_build_outcomes_sql("matchups")}) WHERE outcome IN ('left', 'right')),
records AS (
    SELECT creature_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses
    FROM (SELECT left_id AS creature_id, outcome = 'left' AS won FROM decided
          UNION ALL SELECT right_id, outcome = 'right' FROM decided)
    GROUP BY creature_id)
SELECT creature_id, name, type_1, wins, losses, wins / (wins + losses) AS win_rate,
       (rank() OVER (ORDER BY wins DESC))::INT AS win_rank
FROM records JOIN creatures USING (creature_id) WHERE wins > 0 QUALIFY win_rank <= 20"""

CREATURE_ROSTER_JOB = f"""{_WITH_FIGHTERS},
roster AS (
    SELECT count(*) AS n_creatures, count(DISTINCT [type_1]) AS n_types,
           list(creature_id ORDER BY creature_id) AS ids, list(name ORDER BY creature_id) AS names,
           list(coalesce(name, '') ORDER BY creature_id) FILTER (type_1 = 'Fire') AS fire
    FROM creatures),
showcase AS (SELECT 0 AS matchup_id, ids[4] AS left_id, ids[7] AS right_id FROM roster)
SELECT n_creatures, n_types, coalesce(array_to_string(fire[1:5], ', '), '') AS fire_examples,
       names[4] AS left_name, names[7] AS right_name,
       (SELECT winner_name FROM ({_build_outcomes_sql("showcase")})) AS winner_name
FROM roster"""
