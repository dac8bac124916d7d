"""Users: registration, login lookup and email collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow import config
from clinicflow.functions.numbering import Blocks, plan_blocks, serial_ids


def _blank(c: Column) -> Column:
    return c.isNull() | (F.length(c) == 0)


def _registrations(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The /register requests with both credentials, and those that lack one."""
    reg = requests.where(F.col("route") == F.lit("/register")).select("seq", "email", "password_hash")
    missing = _blank(F.col("email")) | _blank(F.col("password_hash"))
    return reg.where(~missing), reg.where(missing)


def accepted_registrations(users: DataFrame, requests: DataFrame) -> DataFrame:
    """The first complete /register request of each email that no stored user has.

    Only one request per email, found map-side first, meets the users.
    """
    complete, _ = _registrations(requests)
    firsts = complete.groupBy("email").agg(F.min_by(F.struct("seq", "password_hash"), "seq").alias("__first"))
    new = firsts.join(users.select("email").distinct(), "email", "left_anti")
    return new.select("__first.seq", "email", "__first.password_hash")


def _max_id(table: DataFrame) -> int:
    row = table.agg(F.max("id").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def new_users(users: DataFrame, requests: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Accepted registrations as user rows; ids continue after the largest stored one, dense in seq order."""
    accepted = accepted_registrations(users, requests)
    blocks = blocks or plan_blocks(requests, "seq")
    return serial_ids(accepted, "seq", blocks, _max_id(users)).select("id", "email", "password_hash")


def register_users(users: DataFrame, requests: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """The next users table: stored users plus accepted registrations."""
    return users.select("id", "email", "password_hash").unionByName(new_users(users, requests, blocks))


def registration_refusals(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Refused registration requests with seq and reason.

    missing_credentials: email or hash null or empty; email_taken: a stored user
    has exactly this email; duplicate_request: an earlier request with exactly
    this email was accepted.  The accepted requests are written out before the
    others meet them, so Spark can split a hot email.
    """
    complete, missing = _registrations(requests)
    accepted = accepted_registrations(users, requests).select("email", F.col("seq").alias("__accepted"))
    j = complete.join(config.cut_lineage(accepted), "email", "left")
    reason = F.when(F.col("__accepted").isNull(), F.lit("email_taken")).otherwise(F.lit("duplicate_request"))
    refused = j.where(~F.col("seq").eqNullSafe(F.col("__accepted"))).select("seq", reason.alias("reason"))
    return refused.unionByName(missing.select("seq", F.lit("missing_credentials").alias("reason")))


def lookup_users(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Each complete /login request resolved to a user with exactly that email.

    One user per email is kept first (``min(id)``), so the join never
    multiplies requests when emails repeat.  These users are written out, so
    Spark can split the logins of a hot email.
    """
    logins = requests.where(
        (F.col("route") == F.lit("/login")) & ~_blank(F.col("email")) & ~_blank(F.col("password_hash"))
    ).select("seq", "email")
    owners = config.cut_lineage(users.groupBy("email").agg(F.min("id").alias("user_id")))
    j = logins.join(owners, "email", "left")
    return j.select("seq", "email", F.col("user_id").isNotNull().alias("found"), "user_id")


def email_case_conflicts(users: DataFrame) -> DataFrame:
    """Emails that collide once surrounding white space and letter case are ignored."""
    key = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    g = users.groupBy(key.alias("email_key")).agg(
        F.count(F.lit(1)).alias("users"), F.count_distinct("email").alias("variants")
    )
    return g.where(F.col("users") >= 2)
