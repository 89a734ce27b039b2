"""User-action jobs: per-user map of action-type counts, first-seen pairs and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.keyed import first_seen, keyed_map, normalized_label
from eventide.operators.sessions import sessions
from eventide.sources.tables import read_table

KEYED_MAP_SQL = """WITH a AS (SELECT DISTINCT action_id, user_id, lower(trim(action_type)) AS t FROM user_actions),
c AS (SELECT user_id, t, count(*) AS n FROM a GROUP BY ALL)
SELECT user_id, map_from_entries(list(struct_pack(k := t, v := n) ORDER BY t)) AS action_counts,
       sum(n)::BIGINT AS actions
FROM c GROUP BY user_id"""

STATEFUL_DISTINCT_SQL = """SELECT user_id, lower(trim(action_type)) AS action_type, min(event_ts)::TIMESTAMP AS first_event_ts
FROM user_actions GROUP BY ALL"""

STATEFUL_DISTINCT_STREAM_SQL = """SELECT DISTINCT user_id, lower(trim(action_type)) AS action_type FROM user_actions"""

USER_SESSIONS_SQL = """WITH a AS (SELECT DISTINCT action_id, user_id, event_ts::TIMESTAMP AS t FROM user_actions),
g AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true) AS opens FROM a WINDOW w AS (PARTITION BY user_id ORDER BY t)),
s AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY t) AS session FROM g)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS actions FROM s GROUP BY user_id, session"""


def actions_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """User actions with ``action_type`` trimmed and lower-cased."""
    return read_table(spark, data_dir, "user_actions").withColumn("action_type", normalized_label("action_type"))


def keyed_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, a map from action type to distinct actions of that type, and the total."""
    actions = actions_normalized(spark, data_dir)
    return keyed_map(actions, "user_id", "action_type", "action_id", "action_counts", "actions")


def stateful_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (user, action type) once, with its earliest event time."""
    return first_seen(actions_normalized(spark, data_dir), ["user_id", "action_type"], "event_ts", "first_event_ts")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sessions: actions that follow each other by at most 30 minutes."""
    actions = read_table(spark, data_dir, "user_actions").select("action_id", "user_id", "event_ts").dropDuplicates(["action_id"])
    found = sessions(actions, "user_id", "event_ts", gap_minutes=30)
    return found.select("user_id", "session_start", "session_end", F.col("records").alias("actions"))
