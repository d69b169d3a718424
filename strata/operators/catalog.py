"""Repository catalog: CSV parsing, latest-row merge and joins to log mentions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions import logline as L
from strata.operators.asof import as_of
from strata.operators.graph import connected_components
from strata.operators.joins import skew_aware_join
from strata.sources.lines import strip_cr

CATALOG_FIELDS = ["id", "url", "owner_id", "name", "language", "created_at", "forked_from", "deleted", "updated_at"]
DATE_FIELDS = {"created_at": 5, "updated_at": 8}
CATALOG_COLUMNS = ["file", "line_no"] + CATALOG_FIELDS + ["repo"]
NULL_MARK = "\\N"


def _text(raw: Column) -> Column:
    return F.when((raw == F.lit(NULL_MARK)) | (raw == F.lit("")), F.lit(None).cast("string")).otherwise(raw)


def _date_ok(raw: Column, parsed: Column) -> Column:
    return parsed.isNotNull() | (raw == F.lit(L.CATALOG_ZERO_DATE))


def split_catalog(lines: DataFrame) -> DataFrame:
    """(file, line_no, line) -> typed fields plus a rejection reason (NULL when kept).
    Commas split fields with no quoting; fields past the ninth are ignored."""
    value = strip_cr(F.col("line"))
    staged = lines.select("file", "line_no", value.alias("value")).where(F.length("value") > 0)
    staged = staged.withColumn("_f", F.split("value", ",", -1))
    cols = []
    for i, name in enumerate(CATALOG_FIELDS):
        raw = F.get(F.col("_f"), i)
        if name in DATE_FIELDS:
            cols.append(L.parse_catalog_time(raw).alias(name))
            cols.append(raw.alias(f"_{name}_raw"))
        else:
            cols.append(_text(raw).alias(name))
    typed = staged.select("file", "line_no", "value", F.size("_f").alias("_nf"), *cols)
    reason = (
        F.when(F.col("_nf") < 9, F.lit("fields"))
        .when(~_date_ok(F.col("_created_at_raw"), F.col("created_at")), F.lit("created_at"))
        .when(~_date_ok(F.col("_updated_at_raw"), F.col("updated_at")), F.lit("updated_at"))
    )
    return typed.withColumn("reason", reason).withColumn("repo", L.repo_key(F.col("url")))


def catalog_rows(lines: DataFrame) -> DataFrame:
    """Kept catalog rows with their join key."""
    return split_catalog(lines).where(F.col("reason").isNull()).select(*CATALOG_COLUMNS)


def catalog_rejects(lines: DataFrame) -> DataFrame:
    return split_catalog(lines).where(F.col("reason").isNotNull()).select(
        "file", "line_no", F.col("value").alias("line"), "reason"
    )


def latest_per_id(rows: DataFrame) -> DataFrame:
    """One row per id: greatest updated_at (NULL lowest), then later file name,
    then larger line_no.  ``max_by`` is a mergeable aggregate, so each task
    pre-reduces its rows per id before the shuffle."""
    order = F.struct(F.col("updated_at"), F.col("file"), F.col("line_no"))
    payload = F.struct(*[F.col(c) for c in CATALOG_COLUMNS if c != "id"])
    return (
        rows.groupBy("id")
        .agg(F.max_by(payload, order).alias("_row"))
        .select("id", *[F.col(f"_row.{c}").alias(c) for c in CATALOG_COLUMNS if c not in ("id",)])
        .select(*[c for c in CATALOG_FIELDS], "repo", "file", "line_no")
    )


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge new catalog rows into a current table (insert new ids, replace
    older rows).  Associative and idempotent, so any order or split of the
    inputs gives the same table."""
    cols = CATALOG_FIELDS + ["repo", "file", "line_no"]
    rows = updates.select(*cols) if current is None else current.select(*cols).unionByName(updates.select(*cols))
    return latest_per_id(rows)


def merge_versions(versions: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge catalog rows into a table with one row per id and updated_at (null
    being a value of its own), taken from the later file name, then the larger
    line number.  Any order or split of the inputs gives the same table."""
    cols = CATALOG_COLUMNS
    rows = updates.where("id IS NOT NULL").select(*cols)
    rows = rows if versions is None else versions.select(*cols).unionByName(rows)
    latest = F.max_by(F.struct(*[c for c in cols if c not in ("id", "updated_at")]), F.struct("file", "line_no"))
    return rows.groupBy("id", "updated_at").agg(latest.alias("_row")).select("id", "updated_at", "_row.*")


def validity_periods(versions: DataFrame) -> DataFrame:
    """Versions with the period in which each was valid; the current one has no end."""
    order = Window.partitionBy("id").orderBy(F.col("updated_at").asc_nulls_first())
    return versions.select(
        "id", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(order).alias("valid_to"),
        "url", "owner_id", "name", "language", "created_at", "forked_from", "deleted", "repo",
    )


def repo_timeline(history: DataFrame) -> DataFrame:
    """(repo, since, id, language, deleted, valid_from): which catalog version stands for a repository
    from when on.  Of several ids valid at once, the version that began last does, then the greater id;
    a row without an id says that no version is valid any more.

    A version takes over when it begins.  Only where one ends without a successor, since
    its id was given another address, do the repository's other versions matter."""
    versions = history.where("repo IS NOT NULL").select("repo", "id", "language", "deleted", "valid_from", "valid_to")
    version = F.struct("id", "language", "deleted", "valid_from")
    order = F.struct("valid_from", "id")
    begins = versions.groupBy("repo", F.col("valid_from").alias("since")).agg(F.max_by(version, "id").alias("version"))
    ends = versions.where("valid_to IS NOT NULL").select("repo", F.col("valid_to").alias("since")).distinct()
    ends = ends.join(begins.select("repo", "since"), ["repo", "since"], "left_anti")
    holds = (F.col("valid_from").isNull() | (F.col("valid_from") < F.col("since"))) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("since")))
    others = ends.join(versions, "repo").where(holds).groupBy("repo", "since").agg(F.max_by(version, order).alias("version"))
    return begins.unionByName(ends.join(others, ["repo", "since"], "left")).select("repo", "since", "version.*")


def versions_at_mentions(mentions: DataFrame, history: DataFrame) -> DataFrame:
    """Every mention with the catalog version of its repository at its time; nulls where there was none."""
    found = as_of(mentions.select("file", "line_no", "download_id", "ts", "repo"), repo_timeline(history), "repo", "ts", "since")
    return found.select("file", "line_no", "download_id", "ts", "repo", *[F.col(f"state.{c}") for c in ("id", "language", "deleted", "valid_from")])


def fork_families(current: DataFrame) -> DataFrame:
    """(family, id, repo) of catalog repositories that forks connect, through any
    number of steps, with at least one other.  A family is named by its smallest id."""
    known = current.where("id IS NOT NULL").select("id", "repo", "forked_from")
    links = known.where("forked_from IS NOT NULL").select(F.col("id").alias("a"), F.col("forked_from").alias("b"))
    members = known.join(connected_components(links), F.col("id") == F.col("node")).select("component", "id", "repo")
    named = members.groupBy("component").agg(F.min("id").alias("family"), F.count(F.lit(1)).alias("n_repos"))
    return members.join(named.where("n_repos > 1"), "component").select("family", "n_repos", "id", "repo")


def family_activity(families: DataFrame, repo_totals: DataFrame) -> DataFrame:
    """Mentions and failures per family.  ``repo_totals`` has one row (repo, n,
    n_failed) per repository; one that several members share counts once."""
    repos = families.groupBy("family", "repo").agg(F.max("n_repos").alias("n_repos"))
    return repos.join(repo_totals, "repo", "left").groupBy("family").agg(
        F.max("n_repos").alias("n_repos"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_mentions"),
        F.coalesce(F.sum("n_failed"), F.lit(0)).alias("n_failed"),
    )


def catalog_log_join(catalog: DataFrame, mentions: DataFrame, null_safe: bool = False) -> DataFrame:
    """Every (catalog row, mention row) pair with equal repo, hot repositories being
    split.  Nulls never match, unless null_safe makes them equal to each other."""
    m = mentions.select(
        "repo",
        F.col("file").alias("log_file"),
        F.col("line_no").alias("log_line_no"),
        "download_id", "ts", "rest",
    )
    c = catalog.select(
        "repo", F.col("file").alias("cat_file"), F.col("line_no").alias("cat_line_no"),
        "id", "name", "language", "deleted",
    )
    if null_safe:
        # A key that is never null: the repository after a mark, or nothing.
        same = F.coalesce(F.concat(F.lit("="), F.col("repo")), F.lit(""))
        j = skew_aware_join(m.withColumn("_same", same), c.withColumn("_same", same).drop("repo"), "_same")
    else:
        j = skew_aware_join(m, c, "repo")
    return j.select(
        "repo", "cat_file", "cat_line_no", "id", "name", "language", "deleted",
        "log_file", "log_line_no", "download_id", "ts", "rest",
    )


def _failed(rest: Column) -> Column:
    return rest.contains("Failed")


def join_counts(catalog: DataFrame, mentions: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Counts of catalog_log_join rows (and of those whose message contains
    'Failed') without forming the pairs: each side is first reduced to one
    row per key, then the pair count of a key is the product of its counts.
    No hot key survives the pre-aggregation, so nothing is skewed."""
    by = by or []
    cat = catalog.where(F.col("repo").isNotNull()).groupBy("repo", *by).agg(F.count(F.lit(1)).alias("_c"))
    log = mentions.groupBy("repo").agg(
        F.count(F.lit(1)).alias("_m"), F.count_if(_failed(F.col("rest"))).alias("_f")
    )
    j = cat.join(log, "repo", "inner")
    agg = [
        F.coalesce(F.sum(F.col("_c") * F.col("_m")), F.lit(0)).cast("long").alias("n_joined"),
        F.coalesce(F.sum(F.col("_c") * F.col("_f")), F.lit(0)).cast("long").alias("n_failed"),
    ]
    return j.groupBy(*by).agg(*agg) if by else j.agg(*agg)


def unknown_repos(repo_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    known = catalog.where(F.col("repo").isNotNull()).select("repo").distinct()
    return repo_counts.join(known, "repo", "left_anti")


def repos_without_activity(current: DataFrame, mentions: DataFrame) -> DataFrame:
    seen = mentions.select("repo").distinct()
    return current.where(F.col("repo").isNotNull()).join(seen, "repo", "left_anti").select("id", "repo", "deleted")


def fork_counts(current: DataFrame) -> DataFrame:
    forks = current.where(F.col("forked_from").isNotNull()).groupBy("forked_from").agg(F.count(F.lit(1)).alias("n"))
    src = current.where(F.col("id").isNotNull()).select(F.col("id").alias("forked_from"), F.col("repo").alias("source_repo"))
    return forks.join(src, "forked_from", "left").select("forked_from", "source_repo", "n")


def language_counts(current: DataFrame) -> DataFrame:
    return current.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_repos"), F.count_if(F.col("deleted") == F.lit("1")).cast("long").alias("n_deleted")
    )
