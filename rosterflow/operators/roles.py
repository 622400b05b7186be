"""Accounts and their roles: the list that bishops see, and requests to change it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.ranking import latest_before
from rosterflow.schemas import ROLES
from rosterflow.session import materialize


def list_users(accounts: DataFrame, profiles: DataFrame, viewer_id: str) -> DataFrame:
    """Every account with its role, or 'none' without a profile, newest first.

    Only bishops see it; for anybody else it is empty.
    """
    bishop = profiles.where((F.col("id") == viewer_id) & (F.col("role") == "bishop")).agg(F.count(F.lit(1))).scalar()
    people = profiles.select("id", "role", "full_name")
    return accounts.where(bishop > 0).join(people, "id", "left").select(
        "id", "email", "created_at", "last_sign_in_at", F.coalesce("role", F.lit("none")).alias("role"), "full_name",
    ).orderBy(F.desc("created_at"), "id")


def apply_role_changes(accounts: DataFrame, profiles: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Carry out requests to change or delete users, each judged by the roles of its own time.

    ``requests`` has id, actor_id, command ('update_role' or 'delete_user'),
    row_id (the user), requested_at, role and full_name; they count in order of
    time, then id. Only a bishop's requests are carried out, and an earlier one
    may have made or removed that bishop. Roles must be known ones, nobody
    deletes themselves, and users must have an account at that time. A NULL name
    keeps the old one.

    All requests are judged at once, as if the last round's decisions held.
    A request depends on earlier ones only, so each round settles at least the
    next link of every chain of promotions, and the first round that changes
    nothing is right for all.

    Returns the next accounts, the next profiles, and a decision for each request.
    """
    stored = accounts.select("id", F.lit(True).alias("known")).join(profiles.select("id", "role"), "id", "left")
    actor = stored.select(F.col("id").alias("actor_id"), F.col("role").alias("first_role"))
    user = stored.select(F.col("id").alias("row_id"), "known")
    judged = materialize(requests.select("id", "actor_id", "command", "row_id", "requested_at", F.col("role").alias("new_role"), "full_name")
                         .join(actor, "actor_id", "left").join(user, "row_id", "left")
                         .withColumns({"actor_role": F.lit(None).cast("string"), "reason": F.lit("not judged yet")}))
    order, day = ["requested_at", "id"], F.to_date("requested_at")
    changed = 1
    while changed:
        done = judged.where("reason IS NULL").select(
            "row_id", *order, F.when(F.col("command") == "update_role", F.col("new_role")).alias("became"), F.lit(True).alias("touched"),
            (F.col("command") == "delete_user").alias("gone"))
        rows = judged.withColumnRenamed("reason", "before").drop("actor_role")
        rows = latest_before(rows, done.withColumnRenamed("row_id", "actor_id"), "actor_id", order, ["became", "touched"], day)
        rows = latest_before(rows, done, "row_id", order, ["gone"], day)
        role = F.when(F.col("touched"), F.col("became")).otherwise(F.col("first_role"))
        reason = (F.when(~role.eqNullSafe("bishop"), "not a bishop")
                  .when(~F.coalesce(F.col("command").isin("update_role", "delete_user"), F.lit(False)), "unknown command")
                  .when(F.col("known").isNull() | F.col("gone").eqNullSafe(True), "unknown user")
                  .when((F.col("command") == "delete_user") & (F.col("row_id") == F.col("actor_id")), "own account")
                  .when((F.col("command") == "update_role") & ~F.coalesce(F.col("new_role").isin(*ROLES), F.lit(False)), "unknown role"))
        judged = materialize(rows.withColumns({"actor_role": role, "reason": reason}).select(*judged.columns, "before"))
        changed = judged.where(F.col("before").isNull() != F.col("reason").isNull()).limit(1).count()
        judged = judged.drop("before")

    at = F.struct(*order)
    last = judged.where("reason IS NULL").groupBy(F.col("row_id").alias("id")).agg(
        F.max_by("command", at).alias("last_command"), F.max_by("new_role", at).alias("new_role"),
        F.max_by("full_name", F.when(F.col("full_name").isNotNull(), at)).alias("new_name"))
    deleted = last.where("last_command = 'delete_user'").select("id")
    updated = last.where("last_command = 'update_role'").select("id", "new_role", "new_name", F.lit(True).alias("hit"))
    kept = profiles.join(deleted, "id", "left_anti").join(updated, "id", "left").select(*[
        (F.when(F.col("hit"), F.col("new_role")).otherwise(F.col("role")) if c == "role"
         else F.coalesce("new_name", "full_name") if c == "full_name" else F.col(c)).alias(c) for c in profiles.columns])
    first = updated.join(profiles.select("id"), "id", "left_anti").join(accounts.select("id", "email", "created_at"), "id").select(
        "id", "email", "created_at", F.col("new_role").alias("role"), F.col("new_name").alias("full_name"))
    decisions = judged.select("id", "requested_at", "actor_id", "actor_role", "command", F.col("row_id").alias("user_id"),
                              F.col("new_role").alias("role"), F.when(F.col("reason").isNull(), "applied").otherwise("refused").alias("outcome"), "reason")
    return accounts.join(deleted, "id", "left_anti"), kept.unionByName(first, allowMissingColumns=True), decisions
