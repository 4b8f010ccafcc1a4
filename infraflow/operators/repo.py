"""Repository file writes, the pull-request merge gate, and merging what passes it.

The file table keeps the last write per (repo, branch, path); changed modules
are the configuration directories a change touches; a change may merge when
every module's latest plan succeeded.  Everything reduces by key with partial
aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from infraflow.functions.sequence import ordered_neighbors, running_sums

MODULE_PATH = r"^[^/]+/[^/]+/[^/]+/[^/]+/"


def upsert_files(writes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The current file table after applying ``writes`` in ``(ts, seq)`` order; the last write wins.

    ``existing`` (same columns as the result) is the previous snapshot, or none.
    """
    order = F.struct("ts", "seq")
    table = (writes.groupBy("repo", "branch", "path")
             .agg(F.max_by(F.struct("content", "change_id"), order).alias("last"),
                  F.max_by("seq", order).alias("last_seq"), F.min_by("seq", order).alias("first_seq"),
                  F.count("*").alias("writes"))
             .select("repo", "branch", "path", "last.content", "last.change_id", "last_seq", "first_seq", "writes"))
    if existing is None:
        return table
    keys = ["repo", "branch", "path"]
    old = existing.select(*keys, *[F.col(c).alias("old_" + c) for c in
                                   ["content", "change_id", "last_seq", "first_seq", "writes"]])
    j = table.join(old, keys, "full_outer")
    new = F.col("writes").isNotNull()
    return j.select(*keys, *[F.when(new, F.col(c)).otherwise(F.col("old_" + c)).alias(c)
                             for c in ["content", "change_id", "last_seq"]],
                    F.coalesce("old_first_seq", "first_seq").alias("first_seq"),
                    (F.coalesce("writes", F.lit(0)) + F.coalesce("old_writes", F.lit(0))).alias("writes"))


def change_modules(files: DataFrame) -> DataFrame:
    """(change_id, module) for each distinct module directory a change's ``.hcl`` files touch."""
    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    return (files.where(F.col("path").endswith(".hcl") & F.col("path").rlike(MODULE_PATH))
            .select("change_id", parent.alias("module")).distinct())


def changed_modules(files: DataFrame) -> DataFrame:
    """Per change, the sorted module directories and the target environment (segment 2 of the first)."""
    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    is_module = F.col("path").endswith(".hcl") & F.col("path").rlike(MODULE_PATH)
    mods = (files.groupBy("change_id")
            .agg(F.array_sort(F.collect_set(F.when(is_module, parent))).alias("modules")))
    return mods.select("change_id", "modules",
                       F.coalesce(F.split_part(F.try_element_at("modules", F.lit(1)), F.lit("/"), F.lit(2)), F.lit(""))
                       .alias("environment"))


def latest_plans(plan_results: DataFrame) -> DataFrame:
    """The last plan result per (change_id, directory) in ``(ts, seq)`` order."""
    return (plan_results.groupBy("change_id", F.col("directory").alias("module"))
            .agg(F.max_by("exit_code", F.struct("ts", "seq")).alias("exit_code")))


def merge_gate(files: DataFrame, plan_results: DataFrame) -> DataFrame:
    """Per change: modules, environment, failing modules and whether it may merge."""
    mods = changed_modules(files)
    per_module = change_modules(files).join(latest_plans(plan_results), ["change_id", "module"], "left")
    failing = (per_module.groupBy("change_id")
               .agg(F.array_sort(F.collect_list(F.when(F.coalesce(F.col("exit_code") != 0, F.lit(True)),
                                                        F.col("module")))).alias("failing"),
                    F.count_if(F.coalesce(F.col("exit_code") == 0, F.lit(False))).alias("n_passed")))
    j = mods.join(failing, "change_id", "left")
    return j.select("change_id", "environment", "modules",
                    F.coalesce("failing", F.array().cast("array<string>")).alias("failing"),
                    F.size("modules").cast("int").alias("n_modules"),
                    F.coalesce("n_passed", F.lit(0)).cast("int").alias("n_passed"),
                    ((F.size("modules") > 0) & (F.coalesce(F.size("failing"), F.lit(0)) == 0)).alias("ready"))


def ready_merges(files: DataFrame, plan_results: DataFrame) -> DataFrame:
    """(change_id, environment, modules, merged_at, merge_seq): every change that may merge, and when it became ready.

    That moment, the merge point, is the latest of the plan results which decide the gate:
    the last one of each module.  ``merge_seq`` orders merges of one time.
    """
    order = F.struct("ts", "seq")
    last = plan_results.groupBy("change_id", F.col("directory").alias("module")).agg(
        F.max_by("exit_code", order).alias("exit_code"), F.max(order).alias("point"))
    decided = (change_modules(files).join(last, ["change_id", "module"], "left").groupBy("change_id")
               .agg(F.max("point").alias("point"), F.array_sort(F.collect_list("module")).alias("modules"),
                    F.bool_and(F.coalesce(F.col("exit_code") == 0, F.lit(False))).alias("ready")))
    return decided.where("ready").select(
        "change_id", F.split_part(F.col("modules")[0], F.lit("/"), F.lit(2)).alias("environment"), "modules",
        F.col("point.ts").alias("merged_at"), F.col("point.seq").alias("merge_seq"))


def merge_files(files: DataFrame, merges: DataFrame, branch_before: DataFrame | None = None) -> DataFrame:
    """(repo, path, content, branch, change_id, merged_at, merge_seq, merges): the main branch after ``merges``.

    Of the changes that write a path the one with the last merge point counts, with its own
    last write.  The order of merge points decides, not that of the calls: merging in several
    steps, each on the branch the one before left, gives the same as merging all at once.
    """
    own = files.join(merges.select("change_id", "merged_at", "merge_seq"), "change_id").groupBy(
        "repo", "path", "change_id", "merged_at", "merge_seq").agg(
        F.max_by(F.struct("content", "branch"), F.struct("ts", "seq")).alias("last"))
    writes = own.select("repo", "path", "last.content", "last.branch", "change_id", "merged_at", "merge_seq", F.lit(1).cast("bigint").alias("merges"))
    if branch_before is not None:
        writes = writes.unionByName(branch_before)
    row = F.struct("content", "branch", "change_id", "merged_at", "merge_seq")
    return (writes.groupBy("repo", "path").agg(F.max_by(row, F.struct("merged_at", "merge_seq")).alias("row"), F.sum("merges").alias("merges"))
            .select("repo", "path", "row.*", "merges"))


#: The ticket in the name of a branch that the portal opened for a request.
TICKET_BRANCH = r"^(?:infra|self-service)/([^-]*-[^-]*)-"


def plan_callbacks(files: DataFrame, plan_results: DataFrame, requests: DataFrame) -> DataFrame:
    """(seq, ts, change_id, jira_ticket_key, status): a row for each plan result that changes where its change stands.

    A change has failed while the latest plan of any of its modules has, awaits approval once
    all modules have passed, and is being planned until then.  Changes on branches of no known
    ticket and results of directories that the change does not touch give no rows.

    Each result changes by how many modules have failed and how many are planned.  The running
    sums of these give the status before and after it, so a change with a large share of all
    results spans several tasks.
    """
    branch = files.groupBy("change_id").agg(F.min_by("branch", F.struct("ts", "seq")).alias("branch"))
    tickets = branch.select("change_id", F.regexp_extract("branch", TICKET_BRANCH, 1).alias("jira_ticket_key")).where(
        "jira_ticket_key <> ''").join(requests.select("jira_ticket_key"), "jira_ticket_key", "left_semi")
    owned = changed_modules(files).join(tickets, "change_id").select(
        "change_id", "jira_ticket_key", F.size("modules").alias("n_modules"), F.explode("modules").alias("module"))
    results = plan_results.select("change_id", F.col("directory").alias("module"), "ts", "seq",
                                  F.when(F.col("exit_code") == 0, 0).otherwise(1).alias("failed")).join(owned, ["change_id", "module"])
    plans = ordered_neighbors(results.withColumn("plan", F.struct("change_id", "module")), "plan", ["ts", "seq"], ["failed"])
    moves = plans.select("seq", "ts", "change_id", "jira_ticket_key", "n_modules",
                         (F.col("failed") - F.coalesce("prev_failed", F.lit(0))).alias("failing"),
                         F.col("prev_failed").isNull().cast("int").alias("planned"))
    levels = running_sums(moves, "change_id", ["ts", "seq"], ["failing", "planned"])

    def status(failing, planned):
        return (F.when(failing > 0, "plan_failed").when(planned == F.col("n_modules"), "awaiting_approval")
                .otherwise("plan_running"))

    failing_before, planned_before = F.col("total_failing") - F.col("failing"), F.col("total_planned") - F.col("planned")
    now = status(F.col("total_failing"), F.col("total_planned"))
    return levels.where((planned_before == 0) | (now != status(failing_before, planned_before))).select(
        "seq", "ts", "change_id", "jira_ticket_key", now.alias("status"))


MODULE_SOURCE = r'source *= *"([^"?]*)\?ref=([^"]*)"'
RELEASE = r"^v(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)$"


def module_versions(branch: DataFrame) -> DataFrame:
    """(repo, path, source, version, newest_version, versions_behind) of each configuration file that pins a module.

    Releases compare by their numbers.  A file is behind by the different newer releases of the
    same module that any file uses; other versions, such as branch names, are not placed.
    """
    pins = branch.where(F.col("path").endswith(".hcl") & F.col("content").rlike(MODULE_SOURCE)).select(
        "repo", "path", F.regexp_extract("content", MODULE_SOURCE, 1).alias("source"), F.regexp_extract("content", MODULE_SOURCE, 2).alias("version"))
    numbers = F.struct(*[F.regexp_extract("version", RELEASE, i).cast("decimal(38,0)").alias(f"n{i}") for i in (1, 2, 3)])
    pins = pins.withColumn("release", F.when(F.col("version").rlike(RELEASE), numbers))
    # A module has few releases, however many files use them.
    used = pins.where("release is not null").groupBy(F.col("source").alias("s"), F.col("version").alias("v")).agg(F.first("release").alias("r"))
    newest_first = Window.partitionBy("s").orderBy(F.desc("r"))
    used = used.select("s", "v", F.first("v").over(newest_first).alias("newest"), (F.row_number().over(newest_first) - 1).alias("behind"))
    newest = used.groupBy("s").agg(F.first("newest").alias("newest_version"), F.map_from_entries(F.collect_list(F.struct("v", "behind"))).alias("behind"))
    return pins.join(newest, F.col("source") == F.col("s"), "left").select(
        "repo", "path", "source", "version", "newest_version", F.try_element_at("behind", F.col("version")).alias("versions_behind"))
