"""Catalog sync: landed releases -> versions -> XML -> entries -> bronze
and silver snapshots, change feed, merge counts, state, alerts and the
catalog health reports.

The sequential logic (skip a release whose version equals the source's
last completed one; apply completed snapshots in order) is expressed with
windows instead of a driver loop:

* A release that parses cleanly ends with the source's last completed
  version equal to its own, whether it completes or is skipped; a failed
  one changes nothing. So the version a release is compared with is the
  version of the latest earlier *clean* release of the source, one
  ``last(..., ignorenulls)`` over a per-source window of release metadata.
* Bronze after each completed release follows from
  :func:`replay_marker_merge` over entry rows partitioned by (source,
  weakness id); silver and its change feed are derived row by row.

The expensive steps (unzip and XML parse) run once per release in Python
tasks and, in :class:`CatalogRun` with ``materialize=True``, are written
once as Parquet to the shared checkpoint folder (as are the per-release
outcomes and the silver snapshot), so every later branch reads them
instead of parsing or replaying again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.functions.catalog import (clean_title, is_deprecated, parse_flag, search_text,
                                        version_id)
from vulnlake.functions.numeric import percentage
from vulnlake.functions.timefn import DEFAULT_AS_OF, DEFAULT_DAYS, DEFAULT_TZ, as_of_literal, days_before, wall_clock
from vulnlake.session import free_shuffles, materialize
from vulnlake.operators.alerts import failure_alerts
from vulnlake.operators.latest import latest_per_key
from vulnlake.operators.snapshot import dropped_keys, replay_marker_merge, view_change_feed
from vulnlake.sources.catalog import extract_release_xml, parse_entries
from vulnlake.sources.tables import read_table

CONTENT = ["title", "description", "extended_description", "likelihood_of_exploit",
           "potential_mitigations"]
# Nested sections of an entry as JSON.
NESTED = ["alternative_terms", "demonstrative_examples", "selected_observed_examples", "vulnerability_mapping_notes"]
BRONZE_COLUMNS = ["source_id", "weakness_id", "title", "description", "extended_description",
                  "likelihood_of_exploit", "potential_mitigations", "content_history_last_modified",
                  "source_version_id", "ingested_at_utc"]
SILVER_COLUMNS = ["source_id", "weakness_id", "title", "description", "extended_description",
                  "likelihood_of_exploit", "potential_mitigations", "search_text"]
RELEASE_META = ["release_id", "source_id", "file_name", "etag", "last_modified", "landed_at"]

# Failure codes in the order they are checked, with their alert messages.
FAILURES = [
    ("bad_archive", "The release archive or its catalog member cannot be read."),
    ("no_xml_member", "The release archive holds no XML member."),
    ("bad_xml", "The catalog XML is not well-formed."),
    ("no_entries", "The catalog holds no Weakness entry."),
    ("bad_key", "The catalog holds an empty or repeated weakness id."),
]


def release_versions(releases: DataFrame) -> DataFrame:
    """Per release: version id from its ETag and Last-Modified headers."""
    return releases.select("release_id", "source_id",
                           version_id(F.col("etag"), F.col("last_modified")).alias("version_id"))


def _release_order():
    return Window.partitionBy("source_id").orderBy("landed_at", "release_id")


def sync_plan(releases: DataFrame, force: str = "false") -> DataFrame:
    """Process or skip each release by version alone, honouring ``force``.

    The last processed version before a release always equals the version
    of the release just before it (a skipped release repeats it), so one
    ``lag`` over the source's release order decides.
    """
    forced = parse_flag(force)
    v = releases.select(*RELEASE_META).withColumn("version_id", version_id(F.col("etag"), F.col("last_modified")))
    prev = F.lag("version_id").over(_release_order())
    skip = F.lit(False) if forced else F.coalesce(prev == F.col("version_id"), F.lit(False))
    return v.select("release_id", "source_id", "version_id",
                    F.when(skip, F.lit("skip")).otherwise(F.lit("process")).alias("action"),
                    F.when(skip, F.lit("source_unchanged"))
                    .otherwise(F.lit("forced" if forced else "new_version")).alias("reason"))


class CatalogRun:
    """All derived frames of one catalog sync over a table of landed releases.

    Frames are built lazily and shared, so a job that needs several of them
    plans the parse once. With ``materialize``, the nested sections of
    :attr:`entries` are left out unless ``content`` names any.
    """

    def __init__(self, releases: DataFrame, force: str = "false", materialize: bool = False,
                 content: list[str] = CONTENT, history: DataFrame | None = None, replayed: DataFrame | None = None,
                 base: DataFrame | None = None):
        """A run that continues earlier ones also gets their ``history``: the
        status rows (see :attr:`status`) of all releases handled before, with
        ``replay`` set for those that follow a new release in order. These are
        applied again after it, from their stored entries in ``replayed``, onto
        ``base``: the bronze rows as they were before the first release of the
        run, with the ``seq`` of the last one applied to them."""
        self.releases = releases
        self.force = parse_flag(force)
        self.materialize = materialize
        self.content = content
        self.history = history
        self.replayed = replayed
        self.base = base

    # ------------------------------------------------------------ releases
    @cached_property
    def meta(self) -> DataFrame:
        return self.releases.select(*RELEASE_META).withColumn(
            "version_id", version_id(F.col("etag"), F.col("last_modified")))

    @cached_property
    def extracted(self) -> DataFrame:
        return extract_release_xml(self.releases.select("release_id", "archive"))

    @cached_property
    def parsed(self) -> DataFrame:
        parsed = parse_entries(self.extracted.select("release_id", "xml", "error"))
        if self.materialize:
            # Nested sections take most of the space, and few runs apply them.
            unused = [] if set(NESTED) & set(self.content) else [*NESTED, "sections"]
            parsed = materialize(parsed.drop(*unused), "catalog-parsed")
            # The archives were dealt out to be parsed.
            free_shuffles(self.releases.sparkSession)
        return parsed

    @cached_property
    def entries(self) -> DataFrame:
        return self.parsed.filter(F.col("entry_pos") > 0).drop("parse_error")

    @cached_property
    def applied_entries(self) -> DataFrame:
        """Entries of the new releases and of those applied again."""
        return self.entries if self.replayed is None else self.entries.unionByName(self.replayed)

    @cached_property
    def status(self) -> DataFrame:
        """Per release: metadata, version, the first failure found inside the
        archive (NULL when it parses cleanly) and the entry count."""
        parse_status = self.parsed.filter(F.col("entry_pos") == 0).select("release_id", "parse_error")
        keys = (self.entries.groupBy("release_id")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_distinct("weakness_id").alias("n_keys"),
                     F.count(F.when(F.col("weakness_id") == "", 1)).alias("n_blank")))
        r = self.meta.join(parse_status, "release_id", "left").join(keys, "release_id", "left")
        bad_key = (F.col("n_blank") > 0) | (F.col("n_keys") < F.col("n"))
        error = F.coalesce(F.col("parse_error"), F.when(bad_key, F.lit("bad_key")))
        return r.select(*RELEASE_META, "version_id", error.alias("problem"),
                        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                        F.lit(self.force).alias("forced"))

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per release: version, outcome, error, entries and, for
        completed releases, their 1-based position ``seq`` in the source."""
        r = self.status.withColumn("replay", F.lit(True))
        if self.history is not None:
            r = r.unionByName(self.history.select(*r.columns))
        earlier = _release_order().rowsBetween(Window.unboundedPreceding, -1)
        last_good = F.last(F.when(F.col("problem").isNull(), F.col("version_id")), ignorenulls=True).over(earlier)
        skipped = ~F.col("forced") & F.coalesce(F.col("version_id") == last_good, F.lit(False))
        outcome = (F.when(skipped, F.lit("skipped")).when(F.col("problem").isNotNull(), F.lit("failed"))
                   .otherwise(F.lit("completed")))
        r = r.withColumn("outcome", outcome)
        running = _release_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        seq = F.sum(F.when(F.col("outcome") == "completed", 1).otherwise(0)).over(running)
        out = r.select(
            *RELEASE_META, "version_id", "outcome",
            F.when(F.col("outcome") == "failed", F.col("problem")).alias("error"),
            F.when(F.col("outcome") == "completed", F.col("n")).alias("entries"),
            F.when(F.col("outcome") == "completed", seq.cast("int")).alias("seq"), "replay").where("replay").drop("replay")
        if self.materialize:
            # One small row per release; every later branch reads it instead
            # of re-running the per-source windows.
            out = materialize(out, "catalog-outcomes")
        return out

    @cached_property
    def completed(self) -> DataFrame:
        return self.outcomes.filter(F.col("outcome") == "completed").select(
            "release_id", "source_id", "seq", "version_id", "landed_at", "last_modified", "entries")

    @cached_property
    def last_seq(self) -> DataFrame:
        seqs = self.completed.select("source_id", "seq")
        if self.base is not None:
            seqs = seqs.unionByName(self.base.select("source_id", F.col("seq").cast("int")))
        return seqs.groupBy("source_id").agg(F.max("seq").alias("_last_seq"))

    # --------------------------------------------------------------- bronze
    @cached_property
    def states(self) -> DataFrame:
        """Stored bronze row of every key after every completed release."""
        payload = self.content + ["content_history_last_modified", "version_id", "landed_at"]
        rows = self.applied_entries.join(
            self.completed.select("release_id", "source_id", "seq", "version_id", "landed_at"),
            "release_id", "inner").select("source_id", "weakness_id", "seq", *payload)
        if self.base is not None:
            stored = self.base.select("source_id", "weakness_id", F.col("seq").cast("int"), *self.content,
                                      "content_history_last_modified",
                                      F.col("source_version_id").alias("version_id"),
                                      F.col("ingested_at_utc").alias("landed_at"))
            rows = rows.unionByName(stored)
        return replay_marker_merge(rows, ["source_id"], ["weakness_id"], "seq",
                                   "content_history_last_modified", payload)

    @cached_property
    def deletions(self) -> DataFrame:
        return dropped_keys(self.states, ["source_id"], ["weakness_id"], "seq", self.last_seq)

    @cached_property
    def bronze(self) -> DataFrame:
        """Bronze after the run, all sources. A source whose last applied
        release has no entry row left is empty."""
        final = self.states.join(self.last_seq, "source_id", "inner").filter(
            F.col("seq") == F.col("_last_seq"))
        return final.select(
            "source_id", "weakness_id", *[F.col(f"stored.{c}").alias(c) for c in self.content],
            F.col("stored.content_history_last_modified").alias("content_history_last_modified"),
            F.col("stored.version_id").alias("source_version_id"),
            F.col("stored.landed_at").alias("ingested_at_utc"))

    # --------------------------------------------------------------- silver
    def _silver_present(self):
        return ~is_deprecated(F.col("stored.title"))

    def _silver_values(self):
        s = lambda c: F.col(f"stored.{c}")
        return F.struct(*[s(c).alias(c) for c in self.content],
                        search_text(F.col("weakness_id"), s("title"), s("description"),
                                    s("extended_description"), s("potential_mitigations")).alias("search_text"))

    @cached_property
    def silver(self) -> DataFrame:
        silver = silver_from_bronze(self.bronze)
        return materialize(silver, "catalog-silver") if self.materialize else silver

    def changes_of(self, columns: list[str]) -> DataFrame:
        """Change feed of silver that counts changes of ``columns`` only."""
        feed = view_change_feed(self.states, self.deletions, ["source_id"], ["weakness_id"], "seq",
                                self._silver_present(), self._silver_values(), [*columns, "search_text"])
        return feed.join(self.completed.select("source_id", "seq", "release_id"), ["source_id", "seq"])

    @cached_property
    def silver_feed(self) -> DataFrame:
        return self.changes_of(CONTENT)


def silver_from_bronze(bronze: DataFrame, columns: list[str] = CONTENT) -> DataFrame:
    """Non-deprecated bronze rows with ``columns`` and their search text."""
    return bronze.filter(~is_deprecated(F.col("title"))).select(
        "source_id", "weakness_id", *columns,
        search_text(F.col("weakness_id"), F.col("title"), F.col("description"),
                    F.col("extended_description"), F.col("potential_mitigations")).alias("search_text"))


# ---------------------------------------------------------------- reports

def catalog_sync_outcomes(run: CatalogRun) -> DataFrame:
    return run.outcomes.select("release_id", "source_id", "version_id", "outcome", "error", "entries")


def batch_lineage(run: CatalogRun) -> DataFrame:
    return run.completed.select("release_id", "source_id", F.col("version_id").alias("source_version_id"),
                                F.col("landed_at").alias("ingested_at_utc"),
                                F.col("entries").alias("stamped_rows"))


def bronze_merge_counts(run: CatalogRun) -> DataFrame:
    """Per completed release: inserts, updates, deletes, unchanged keys and
    ignored edits (unchanged marker, different content) under the marker rule."""
    edited = F.lit(False)
    for c in CONTENT:
        edited = edited | (F.coalesce(F.col(c), F.lit("")) != F.coalesce(F.col(f"stored.{c}"), F.lit("")))
    per = (run.states.groupBy("source_id", "seq")
           .agg(F.count(F.when(F.col("_op") == "insert", 1)).alias("inserted"),
                F.count(F.when(F.col("_op") == "update", 1)).alias("updated"),
                F.count(F.when(F.col("_op") == "unchanged", 1)).alias("unchanged"),
                F.count(F.when((F.col("_op") == "unchanged") & edited, 1)).alias("ignored_edits"),
                F.count(F.lit(1)).alias("bronze_rows")))
    dels = run.deletions.groupBy("source_id", "seq").agg(F.count(F.lit(1)).alias("deleted"))
    out = (run.completed.select("release_id", "source_id", "seq")
           .join(per, ["source_id", "seq"], "left").join(dels, ["source_id", "seq"], "left"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return out.select("release_id", "source_id", z("inserted"), z("updated"), z("deleted"),
                      z("unchanged"), z("ignored_edits"), z("bronze_rows"))


def silver_change_feed(run: CatalogRun, *more: str) -> DataFrame:
    """The change feed of silver; ``more`` names further columns to show."""
    return run.silver_feed.select(
        "source_id", "weakness_id", "change_type", F.col("release_id").alias("commit_release_id"),
        F.col("seq").cast("int").alias("commit_seq"), F.col("image.title").alias("title"),
        F.col("image.search_text").alias("search_text"), *[F.col(f"image.{c}").alias(c) for c in more])


def bronze_changes(run: CatalogRun) -> DataFrame:
    """The bronze rows that each completed release wrote (``change_type`` updated,
    for new ones as well) or deleted."""
    written = run.states.where("_op != 'unchanged'").select(
        "source_id", "weakness_id", "seq", F.lit("updated").alias("change_type"), "stored.title", "stored.description",
        F.col("stored.version_id").alias("source_version_id"))
    gone = run.deletions.select("source_id", "weakness_id", "seq", F.lit("deleted").alias("change_type"),
                                *[F.lit(None).cast("string").alias(c) for c in ("title", "description", "source_version_id")])
    return written.union(gone).join(run.completed.select("source_id", "seq", "release_id", "landed_at"), ["source_id", "seq"])


def silver_merge_counts(run: CatalogRun) -> DataFrame:
    """Per completed release: silver inserts, updates, deletes, unchanged
    keys and the row count afterwards."""
    feed = (run.silver_feed.groupBy("source_id", "seq")
            .agg(F.count(F.when(F.col("change_type") == "insert", 1)).alias("inserted"),
                 F.count(F.when(F.col("change_type") == "update_postimage", 1)).alias("updated"),
                 F.count(F.when(F.col("change_type") == "delete", 1)).alias("deleted")))
    rows = (run.states.filter(run._silver_present()).groupBy("source_id", "seq")
            .agg(F.count(F.lit(1)).alias("silver_rows")))
    out = (run.completed.select("release_id", "source_id", "seq")
           .join(feed, ["source_id", "seq"], "left").join(rows, ["source_id", "seq"], "left"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out.select("release_id", "source_id", z("inserted").alias("inserted"),
                      z("updated").alias("updated"), z("deleted").alias("deleted"),
                      (z("silver_rows") - z("inserted") - z("updated")).alias("unchanged"),
                      z("silver_rows").alias("silver_rows"))


def sync_states(run: CatalogRun) -> DataFrame:
    """The state that each completed release leaves behind."""
    return run.completed.select("source_id", "release_id", "version_id",
                    F.coalesce(F.col("last_modified"), F.lit("")).alias("last_modified"),
                    F.col("landed_at").alias("processed_at_utc"),
                    F.col("seq").cast("bigint").alias("completed_releases"))


def latest_states(states: DataFrame) -> DataFrame:
    """Per source: its last completed release and how many completed."""
    return latest_per_key(states, ["source_id"], [F.desc("completed_releases")])


def sync_state_log(run: CatalogRun) -> DataFrame:
    return latest_states(sync_states(run))


def release_failure_alerts(run: CatalogRun) -> DataFrame:
    """One alert row per failed release (no job run exists for it)."""
    messages = F.create_map(*[x for code, msg in FAILURES for x in (F.lit(code), F.lit(msg))])
    failed = run.outcomes.filter(F.col("outcome") == "failed").select(
        "release_id", F.col("source_id").alias("source"), F.lit("catalog_sync").alias("component"),
        F.col("error").alias("error_type"), F.element_at(messages, F.col("error")).alias("error_message"),
        F.col("landed_at").alias("occurred_at"),
        F.create_map(F.lit("release_id"), F.col("release_id").cast("string"),
                     F.lit("file_name"), F.col("file_name")).alias("context"))
    return failure_alerts(failed).select("release_id", "source", "component", "error_type", "error_message",
                                         "occurred_at_utc", "context", "run_id")


def raw_release_landing(run: CatalogRun) -> DataFrame:
    """Per (source, version) with a readable member: the latest landed copy."""
    x = run.extracted.filter(F.col("member").isNotNull()).select("release_id", "xml_bytes", "xml_sha256")
    m = run.meta.select("release_id", "source_id", "version_id", "landed_at").join(x, "release_id")
    w = Window.partitionBy("source_id", "version_id").orderBy(F.col("landed_at").desc(), F.col("release_id").desc())
    return (m.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("source_id", "version_id", "release_id", "xml_bytes", "xml_sha256"))


def entry_section_items(run: CatalogRun) -> DataFrame:
    return (run.entries.select("release_id", "entry_pos", F.explode("sections").alias("s"))
            .select("release_id", "entry_pos", "s.section", "s.item_pos", "s.fields"))


def parse_catalog_entries(run: CatalogRun) -> DataFrame:
    return run.entries.select("release_id", "entry_pos", "weakness_id", "title", "description",
                              "extended_description", "likelihood_of_exploit",
                              "content_history_last_modified")


def deprecated_flags(bronze: DataFrame) -> DataFrame:
    return bronze.select("source_id", "weakness_id", is_deprecated(F.col("title")).alias("is_deprecated"))


def clean_titles(bronze: DataFrame) -> DataFrame:
    return bronze.select("source_id", "weakness_id", clean_title(F.col("title")).alias("clean_title"))


def bronze_search_text(bronze: DataFrame) -> DataFrame:
    return bronze.select("source_id", "weakness_id",
                         search_text(F.col("weakness_id"), F.col("title"), F.col("description"),
                                     F.col("extended_description"), F.col("potential_mitigations")
                                     ).alias("search_text"))


def layer_counts(bronze: DataFrame, silver: DataFrame, as_of: str = DEFAULT_AS_OF,
                 tz: str = DEFAULT_TZ) -> DataFrame:
    """One row: bronze and silver row counts and their gap. Both tables are
    stacked and counted by one global aggregate (one row even when empty)."""
    stacked = (bronze.select(F.lit(1).alias("b"), F.lit(0).alias("s"))
               .unionByName(silver.select(F.lit(0).alias("b"), F.lit(1).alias("s"))))
    agg = stacked.agg(F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bronze_count"),
                      F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("silver_count"))
    ts = as_of_literal(as_of)
    return agg.select(ts.alias("generated_at_utc"), wall_clock(ts, tz).alias("generated_at_kst"),
                      "bronze_count", "silver_count",
                      (F.col("bronze_count") - F.col("silver_count")).alias("count_gap"))


def _ingest_window(bronze: DataFrame, as_of: str, days: int, tz: str) -> DataFrame:
    t = F.col("ingested_at_utc")
    return (bronze.filter(t >= days_before(as_of, days))
            .withColumn("_d_utc", F.to_date(t)).withColumn("_d_kst", F.to_date(wall_clock(t, tz))))


def ingest_trend(bronze: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                 tz: str = DEFAULT_TZ) -> DataFrame:
    g = (_ingest_window(bronze, as_of, days, tz).groupBy("_d_utc", "_d_kst")
         .agg(F.count(F.lit(1)).alias("ingested_rows"),
              F.count_distinct("source_version_id").alias("distinct_source_versions"),
              F.max("ingested_at_utc").alias("latest_ingest_time_utc")))
    return g.select(F.col("_d_utc").alias("ingest_date_utc"), F.col("_d_kst").alias("ingest_date_kst"),
                    "ingested_rows", "distinct_source_versions", "latest_ingest_time_utc",
                    wall_clock(F.col("latest_ingest_time_utc"), tz).alias("latest_ingest_time_kst")
                    ).orderBy("ingest_date_utc", "ingest_date_kst")


def deprecated_ratio(bronze: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                     tz: str = DEFAULT_TZ) -> DataFrame:
    g = (_ingest_window(bronze, as_of, days, tz).groupBy("_d_utc", "_d_kst")
         .agg(F.count(F.lit(1)).alias("total_rows"),
              F.count(F.when(is_deprecated(F.col("title")), 1)).alias("deprecated_rows")))
    return g.select(F.col("_d_utc").alias("metric_date_utc"), F.col("_d_kst").alias("metric_date_kst"),
                    "total_rows", "deprecated_rows",
                    percentage(F.col("deprecated_rows"), F.col("total_rows"), 2).alias("deprecated_ratio_pct")
                    ).orderBy("metric_date_utc", "metric_date_kst")


def search_text_quality(bronze: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                        tz: str = DEFAULT_TZ) -> DataFrame:
    rows = _ingest_window(bronze, as_of, days, tz).filter(~is_deprecated(F.col("title")))
    text = search_text(F.col("weakness_id"), F.col("title"), F.col("description"),
                       F.col("extended_description"), F.col("potential_mitigations"))
    g = (rows.groupBy("_d_utc", "_d_kst")
         .agg(F.count(F.lit(1)).alias("evaluated_rows"),
              F.count(F.when(F.coalesce(F.trim(text), F.lit("")) == "", 1)).alias("empty_search_text_rows")))
    return g.select(F.col("_d_utc").alias("metric_date_utc"), F.col("_d_kst").alias("metric_date_kst"),
                    "evaluated_rows", "empty_search_text_rows",
                    percentage(F.col("empty_search_text_rows"), F.col("evaluated_rows"), 4)
                    .alias("empty_search_text_ratio_pct")).orderBy("metric_date_utc", "metric_date_kst")


def silver_validation(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One row of post-sync checks on stored silver; reports, never fixes."""
    stacked = (bronze.select(F.lit("b").alias("t"), F.lit(None).cast("string").alias("title"),
                             F.lit(None).cast("string").alias("search_text"))
               .unionByName(silver.select(F.lit("s").alias("t"), "title", "search_text")))
    is_s = F.col("t") == "s"
    return stacked.agg(
        F.count(F.when(F.col("t") == "b", 1)).alias("bronze_rows"),
        F.count(F.when(is_s, 1)).alias("silver_rows"),
        F.count(F.when(is_s & is_deprecated(F.col("title")), 1)).alias("deprecated_in_silver"),
        F.count(F.when(is_s & (F.coalesce(F.trim(F.col("search_text")), F.lit("")) == ""), 1)).alias("blank_search_text"))


# ---------------------------------------------------------- query entries

def _run(spark: SparkSession, base_dir: str, materialize: bool = False) -> CatalogRun:
    return CatalogRun(read_table(spark, base_dir, "catalog_releases"), materialize=materialize)


def release_versions_query(spark, base_dir):
    return release_versions(read_table(spark, base_dir, "catalog_releases"))


def sync_plan_query(spark, base_dir):
    return sync_plan(read_table(spark, base_dir, "catalog_releases"))


def extract_release_xml_query(spark, base_dir):
    return extract_release_xml(read_table(spark, base_dir, "catalog_releases")).drop("xml")


def parse_catalog_entries_query(spark, base_dir):
    return parse_catalog_entries(_run(spark, base_dir))


def entry_section_items_query(spark, base_dir):
    return entry_section_items(_run(spark, base_dir))


def catalog_sync_outcomes_query(spark, base_dir):
    """Runs the sync job into a fresh warehouse folder and returns its outcomes."""
    from vulnlake.plans.catalog_job import read_table_version, synced_warehouse
    return read_table_version(spark, synced_warehouse(spark, read_table(spark, base_dir, "catalog_releases")), "outcomes")


def bronze_snapshot_query(spark, base_dir):
    return _run(spark, base_dir, materialize=True).bronze


def silver_snapshot_query(spark, base_dir):
    return _run(spark, base_dir, materialize=True).silver


def batch_lineage_query(spark, base_dir):
    return batch_lineage(_run(spark, base_dir, materialize=True))


def bronze_merge_counts_query(spark, base_dir):
    return bronze_merge_counts(_run(spark, base_dir, materialize=True))


def silver_merge_counts_query(spark, base_dir):
    return silver_merge_counts(_run(spark, base_dir, materialize=True))


def silver_change_feed_query(spark, base_dir):
    return silver_change_feed(_run(spark, base_dir, materialize=True))


def release_failure_alerts_query(spark, base_dir):
    return release_failure_alerts(_run(spark, base_dir, materialize=True))


def raw_release_landing_query(spark, base_dir):
    """Writes the raw files into a new folder and returns what they are."""
    from vulnlake.plans.catalog_job import land_raw_xml
    from vulnlake.session import scratch_path
    run = _run(spark, base_dir)
    run.extracted = materialize(run.extracted, "catalog-xml")
    land_raw_xml(run, scratch_path(spark, "catalog-raw"))
    return raw_release_landing(run)


def deprecated_flags_query(spark, base_dir):
    return deprecated_flags(_run(spark, base_dir, materialize=True).bronze)


def clean_titles_query(spark, base_dir):
    return clean_titles(_run(spark, base_dir, materialize=True).bronze)


def bronze_search_text_query(spark, base_dir):
    return bronze_search_text(_run(spark, base_dir, materialize=True).bronze)


def layer_counts_query(spark, base_dir):
    run = _run(spark, base_dir, materialize=True)
    return layer_counts(run.bronze, run.silver)


def ingest_trend_query(spark, base_dir):
    return ingest_trend(_run(spark, base_dir, materialize=True).bronze)


def deprecated_ratio_query(spark, base_dir):
    return deprecated_ratio(_run(spark, base_dir, materialize=True).bronze)


def search_text_quality_query(spark, base_dir):
    return search_text_quality(_run(spark, base_dir, materialize=True).bronze)


def silver_validation_query(spark, base_dir):
    run = _run(spark, base_dir, materialize=True)
    return silver_validation(run.bronze, run.silver)


def snapshot_table_write_query(spark, base_dir, target_table: str = "weakness_catalog",
                               silver_table: str = ""):
    from vulnlake.session import scratch_path
    from vulnlake.sinks import write_catalog_tables
    run = _run(spark, base_dir, materialize=True)
    return write_catalog_tables(spark, run.bronze, run.silver, scratch_path(spark, "tables"),
                                target_table, silver_table, retired=[])


# Reference SQL (DuckDB): version id of every landed release.
RELEASE_VERSIONS_SQL = """
SELECT release_id, source_id,
       substr(sha256(trim(COALESCE(etag, ''), '"') || '|' || COALESCE(last_modified, '')), 1, 16) AS version_id
FROM catalog_releases
"""

# Reference SQL (DuckDB): process or skip by version, force off.
SYNC_PLAN_SQL = """
WITH v AS (""" + RELEASE_VERSIONS_SQL.replace("SELECT release_id, source_id,",
                                             "SELECT release_id, source_id, landed_at,") + """)
SELECT release_id, source_id, version_id,
       CASE WHEN COALESCE(LAG(version_id) OVER w = version_id, false) THEN 'skip' ELSE 'process' END AS action,
       CASE WHEN COALESCE(LAG(version_id) OVER w = version_id, false) THEN 'source_unchanged'
            ELSE 'new_version' END AS reason
FROM v
WINDOW w AS (PARTITION BY source_id ORDER BY landed_at, release_id)
"""


def catalog_source_health(run: CatalogRun, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per catalog source: releases landed, completed, skipped and failed,
    the last completed version with its landing time and age in hours at
    ``as_of``, and the bronze and silver sizes after the run."""
    o = run.outcomes
    counts = o.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("releases"),
        F.count(F.when(F.col("outcome") == "completed", 1)).alias("completed"),
        F.count(F.when(F.col("outcome") == "skipped", 1)).alias("skipped"),
        F.count(F.when(F.col("outcome") == "failed", 1)).alias("failed"),
        F.max("landed_at").alias("last_landed_utc"))
    last = sync_state_log(run).select("source_id", F.col("version_id").alias("last_version_id"),
                                      F.col("processed_at_utc").alias("last_completed_utc"))
    sizes = (run.bronze.groupBy("source_id")
             .agg(F.count(F.lit(1)).alias("bronze_rows"),
                  F.count(F.when(~is_deprecated(F.col("title")), 1)).alias("silver_rows")))
    age = (F.unix_seconds(as_of_literal(as_of)) - F.unix_seconds(F.col("last_completed_utc"))) / 3600.0
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return (counts.join(last, "source_id", "left").join(sizes, "source_id", "left")
            .select("source_id", "releases", "completed", "skipped", "failed", "last_landed_utc",
                    "last_version_id", "last_completed_utc",
                    wall_clock(F.col("last_completed_utc"), tz).alias("last_completed_kst"),
                    F.round(age, 2).alias("hours_since_last_completed"),
                    z("bronze_rows"), z("silver_rows")))


def catalog_source_health_query(spark, base_dir):
    return catalog_source_health(_run(spark, base_dir, materialize=True))
