"""What the streams remember about each key, in Spark's state store.

A micro-batch reads and writes the state of the keys it touches and no other.
State holds a key's beacons by ``seq``, so beacons that arrive out of order or
twice give the same rows. Times are kept as text, which has no time zone.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from leadlytics.operators import ingest

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_state_store(spark: SparkSession) -> None:
    """Keyed map state needs the RocksDB store; streams that began with another one keep theirs."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def as_text(column: str) -> Column:
    return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(column)


POST = "name string, plan_id int, plan_status string, user_type string, signed_up_ts string, last_login_ts string, received_at string"
VERSIONS = ("id long, email string, name string, plan_id int, previous_plan int, has_previous boolean, plan_status string, user_type string, "
            "current_active boolean, signed_up_ts string, last_login_ts string, received_at string")


class PlanHistory(StatefulProcessor):
    """Gives all plan versions of an email whenever it posts, as each post also renews the older ones."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.posts = handle.getMapState("posts", "seq long", POST)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        for row in rows:
            self.posts.updateValue((row["seq"],), tuple(row[c.split()[0]] for c in POST.split(", ")))
        posts = sorted(((seq[0], *post) for seq, post in self.posts.iterator()), key=lambda post: post[0])
        versions = [post for before, post in zip([None, *posts], posts) if before is None or before[2] != post[2]]
        name, signed_up, last_login = posts[-1][1], posts[-1][5], posts[-1][6]
        for before, (seq, _, plan, status, kind, _, _, received) in zip([None, *versions], versions):
            yield Row(id=seq, email=key[0], name=name, plan_id=plan, previous_plan=before and before[2], has_previous=before is not None,
                      plan_status=status, user_type=kind, current_active=seq == versions[-1][0], signed_up_ts=signed_up,
                      last_login_ts=last_login, received_at=received)

    def close(self) -> None:
        pass


def plan_versions(changes: DataFrame) -> DataFrame:
    """A stream of the plan versions of every email that posts."""
    posts = ingest.plan_posts(changes).select("email", "seq", "name", "plan_id", "plan_status", "user_type",
                                              *[as_text(c) for c in ("signed_up_ts", "last_login_ts", "received_at")])
    return posts.groupBy("email").transformWithState(PlanHistory(), VERSIONS, "Update", "None")


def with_plan_flags(versions: DataFrame, plans: DataFrame) -> DataFrame:
    """Finished subscription rows: the current version tells whether it ranks above the one before."""
    rank = lambda name: plans.select(F.col("plan_id").alias(f"_{name}"), F.col("plan_sequence").alias(f"_{name}_rank"))
    ranked = versions.join(rank("new"), F.col("plan_id") == F.col("_new"), "left").join(rank("old"), F.col("previous_plan") == F.col("_old"), "left")
    higher = F.coalesce("_new_rank", F.lit(0)) > F.coalesce("_old_rank", F.lit(0))
    moved = F.col("current_active") & F.col("has_previous")
    time = lambda column, name: F.col(column).cast("timestamp_ntz").alias(name)
    return ranked.select("id", "email", "name", "plan_id", "plan_status", "user_type", "current_active",
                         (moved & higher).alias("upgrade_status"), (moved & ~higher).alias("downgrade_status"),
                         time("signed_up_ts", "signed_up_date"), time("last_login_ts", "last_login_date"), time("received_at", "created"))


SESSIONS = "id long, email string, osuser_id long, last_login string, last_logout string"


class LoginSessions(StatefulProcessor):
    """Gives the sessions of a user that new logins open or new logouts change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.beacons = handle.getMapState("beacons", "seq long", "is_login boolean, t string")

    @staticmethod
    def pair(beacons: dict[int, tuple]) -> dict[int, list]:
        """Login and logout time by login; a logout closes the newest login before it, and the last one counts."""
        sessions, last = {}, None
        for seq in sorted(beacons):
            is_login, t = beacons[seq]
            if is_login:
                last = seq
                sessions[seq] = [t, None]
            elif last is not None:
                sessions[last][1] = t
        return sessions

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        user_id, email, alone = key
        new = {row["seq"]: (row["is_login"], row["t"]) for row in rows}
        known = {}
        if alone is None:  # a login without an email or user id is never closed, so it needs no state
            known = {seq[0]: tuple(beacon) for seq, beacon in self.beacons.iterator()}
            for seq, beacon in new.items():
                self.beacons.updateValue((seq,), beacon)
        before = self.pair(known)
        for seq, (login, logout) in self.pair(known | new).items():
            if before.get(seq) != [login, logout]:
                yield Row(id=seq, email=email, osuser_id=user_id, last_login=login, last_logout=logout)

    def close(self) -> None:
        pass


def login_sessions(logins: DataFrame, logouts: DataFrame) -> DataFrame:
    """A stream of new and changed sessions of cleaned logins and logouts."""
    beacons = logins.withColumn("is_login", F.lit(True)).unionByName(logouts.withColumn("is_login", F.lit(False)))
    whole = F.col("user_id").isNotNull() & F.col("email").isNotNull()
    keyed = beacons.where(F.col("is_login") | whole).select("user_id", "email", F.when(~whole, F.col("seq")).alias("alone"), "seq", "is_login", as_text("t"))
    return keyed.groupBy("user_id", "email", "alone").transformWithState(LoginSessions(), SESSIONS, "Update", "None")


def with_duration(sessions: DataFrame) -> DataFrame:
    rows = sessions.select("id", "email", "osuser_id", *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("last_login", "last_logout")])
    return rows.withColumn("session_duration", F.expr("timestampdiff(SECOND, last_login, last_logout)").cast("long"))
