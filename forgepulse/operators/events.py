"""Promotion events: validating edits, applying them as sets, listing and placing on the series.

Edits arrive as rows of changes (``insert``, ``patch``, ``upsert``, ``delete``) in ``change_seq``
order. They are applied without a sequential fold: per event id, a few aggregates (when it was
created, its first delete, its last whole-row replacement, the latest non-null patch value of
each field after that) give the final row and the outcome of every change. All steps are
``groupBy`` and equi-joins on the event id, so a heavily edited event is aggregated map-side
instead of being replayed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.dates import day_prefix, iso_utc_text
from forgepulse.functions.text import clean, strip
from forgepulse.operators.traffic import MEASURES, series

OPS = ("insert", "patch", "upsert", "delete")
TEXT_FIELDS = ("event_time_utc", "owner", "repo", "event_type", "platform", "location", "url",
               "title", "notes", "framework")
FIELDS = TEXT_FIELDS + ("trail_days",)
REQUIRED = ("repo", "event_type", "platform", "title")
EVENT_COLUMNS = ("id",) + FIELDS + ("created_at_utc", "updated_at_utc")
DEFAULT_TRAIL_DAYS = 3
_INTEGER = r"^[+-]?[0-9]+$"


def cleaned_changes(changes: DataFrame) -> DataFrame:
    """Changes with stripped text (blank as NULL), the parsed id and ``trail_days``, and the
    first rule each one breaks as ``reject_reason`` (NULL when valid)."""
    c = changes.select(
        "change_seq", "submitted_at_utc", strip("op").alias("op"), clean("id").alias("id_text"),
        *[clean(f).alias(f) for f in TEXT_FIELDS], clean("trail_days").alias("trail_text"))
    id_new = F.col("id_text").isNull() | (F.col("id_text") == "0")
    id_int = F.when(~id_new & F.col("id_text").rlike(_INTEGER), F.col("id_text").try_cast("bigint"))
    trail_int = F.when(F.col("trail_text").rlike(_INTEGER), F.col("trail_text").try_cast("int"))
    c = c.withColumns({"id_new": id_new, "target_id": id_int, "trail_days": trail_int})
    op = F.col("op")
    creates_or_replaces = op.isin("insert", "upsert")
    reason = F.when(op.isNull() | ~op.isin(*OPS), F.lit("unknown op"))
    reason = reason.when(~F.col("id_new") & F.col("target_id").isNull(), F.lit("invalid id"))
    reason = reason.when(op.isin("patch", "delete") & F.col("id_new"), F.lit("invalid id"))
    for f in REQUIRED:
        reason = reason.when(creates_or_replaces & F.col(f).isNull(), F.lit(f"missing required field: {f}"))
    trail_text = F.col("trail_text")
    reason = reason.when(trail_text.isNotNull() & ~trail_text.rlike(_INTEGER), F.lit("invalid trail_days"))
    reason = reason.when(
        trail_text.isNotNull() & (F.col("trail_days").isNull() | ~F.col("trail_days").between(0, 365)),
        F.lit("trail_days must be between 0 and 365"))
    return c.withColumn("reject_reason", reason)


def validate_events(changes: DataFrame) -> DataFrame:
    """``change_seq, valid, reject_reason`` for every change, before anything is applied."""
    return cleaned_changes(changes).select(
        "change_seq", F.col("reject_reason").isNull().alias("valid"), "reject_reason")


def _full_row(default_owner: str) -> dict[str, Column]:
    """Field values of a new or wholly replaced event: defaults reapplied, omitted text NULL."""
    values = {f: F.col(f) for f in FIELDS}
    values["owner"] = F.coalesce(F.col("owner"), F.lit(default_owner))
    values["event_time_utc"] = F.coalesce(F.col("event_time_utc"), iso_utc_text("submitted_at_utc"))
    values["trail_days"] = F.coalesce(F.col("trail_days"), F.lit(DEFAULT_TRAIL_DAYS))
    return values


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint a change set in the session's shared checkpoint folder.

    The text cleaning and validation expressions are evaluated once; later steps read the result
    instead of re-planning (and re-inlining) the whole expression tree in every branch.
    """
    return df.checkpoint(eager=True)


def validated(changes: DataFrame) -> DataFrame:
    """The cleaned changes with their reject reasons, computed once."""
    return _cut(cleaned_changes(changes))


def change_stream(events: DataFrame, cleaned: DataFrame, default_owner: str,
                  kinds: tuple[str, ...] = ("create", "patch", "replace", "delete")) -> DataFrame:
    """Valid changes as ``event_id, change_seq, kind, submitted_at_utc, <fields>, touches``.

    ``cleaned`` is the output of :func:`validated`. ``kind`` is ``create`` (an insert, or an
    upsert without id), ``replace`` (an upsert with an id), ``patch`` or ``delete``. New events
    get ids above every stored id, distinct per change and the same whichever other changes are known:
    ``max(stored id) + change_seq``.
    """
    c = cleaned.filter(F.col("reject_reason").isNull())
    op = F.col("op")
    kind = (F.when(op == "insert", "create").when((op == "upsert") & F.col("id_new"), "create")
            .when(op == "upsert", "replace").otherwise(op))
    c = c.withColumn("kind", kind).filter(F.col("kind").isin(*kinds))
    new_id = F.lit(events.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]) + F.col("change_seq")
    full = _full_row(default_owner)
    is_full = F.col("kind").isin("create", "replace")
    values = {f: F.when(is_full, full[f]).when(F.col("kind") == "patch", F.col(f)) for f in FIELDS}
    touches = F.greatest(*[F.col(f).isNotNull() for f in FIELDS])
    out = c.select(
        F.when(F.col("kind") == "create", new_id).otherwise(F.col("target_id")).alias("event_id"),
        "change_seq", "kind", "submitted_at_utc",
        *[v.alias(f) for f, v in values.items()],
        (is_full | ((F.col("kind") == "patch") & touches)).alias("touches"))
    return _cut(out)


def _timeline(stream: DataFrame, events: DataFrame) -> DataFrame:
    """Each change with whether its event existed when it applied (``alive``)."""
    stored = events.select(F.col("id").alias("event_id"), F.lit(True).alias("stored")).distinct()
    created = stream.groupBy("event_id").agg(
        F.min(F.when(F.col("kind") == "create", F.col("change_seq"))).alias("create_seq"))
    s = stream.join(created, "event_id").join(stored, "event_id", "left")
    born = F.coalesce(F.col("stored"), F.lit(False)) | (
        F.col("create_seq").isNotNull() & (F.col("change_seq") >= F.col("create_seq")))
    s = s.withColumn("born", born)
    deleted = s.groupBy("event_id").agg(F.min(
        F.when((F.col("kind") == "delete") & F.col("born"), F.col("change_seq"))).alias("delete_seq"))
    s = s.join(deleted, "event_id")
    alive = F.col("born") & (F.col("delete_seq").isNull() | (F.col("change_seq") <= F.col("delete_seq")))
    return s.withColumn("alive", alive)


def _final_rows(events: DataFrame, timeline: DataFrame) -> DataFrame:
    """The events table after the changes: the last whole-row write, then later patches per field."""
    eff = timeline.filter(F.col("alive") & (F.col("kind") != "delete"))
    last_full = eff.groupBy("event_id").agg(F.max(F.when(
        F.col("kind").isin("create", "replace"), F.col("change_seq"))).alias("full_seq"),
        F.max(F.when(F.col("kind") == "create", F.col("submitted_at_utc"))).alias("_created"))
    eff = eff.join(last_full, "event_id")
    after_full = F.col("full_seq").isNull() | (F.col("change_seq") >= F.col("full_seq"))
    eff = eff.filter(after_full)
    latest = {f: F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("change_seq"))) for f in FIELDS}
    state = eff.groupBy("event_id").agg(
        F.max("full_seq").alias("full_seq"),
        *[v.alias(f"_new_{f}") for f, v in latest.items()],
        F.max_by("submitted_at_utc", F.when(F.col("touches"), F.col("change_seq"))).alias("_updated"),
        F.max("_created").alias("_created"))
    gone = timeline.filter(F.col("delete_seq").isNotNull()).select("event_id").distinct()
    replaced = F.col("full_seq").isNotNull()
    old = events.withColumnRenamed("id", "event_id")
    kept_old = old.join(gone, "event_id", "left_anti").join(state, "event_id", "left").select(
        F.col("event_id").alias("id"),
        *[F.when(replaced, F.col(f"_new_{f}")).otherwise(F.coalesce(F.col(f"_new_{f}"), F.col(f))).alias(f)
          for f in FIELDS],
        "created_at_utc",
        F.coalesce("_updated", "updated_at_utc").alias("updated_at_utc"))
    new = state.filter(F.col("_created").isNotNull()).join(gone, "event_id", "left_anti").select(
        F.col("event_id").alias("id"), *[F.col(f"_new_{f}").alias(f) for f in FIELDS],
        F.col("_created").alias("created_at_utc"), F.col("_updated").alias("updated_at_utc"))
    return kept_old.unionByName(new).select(
        *[F.col(c).cast("int") if c == "trail_days" else F.col(c) for c in EVENT_COLUMNS])


def apply_changes(events: DataFrame, changes: DataFrame, default_owner: str,
                  kinds: tuple[str, ...] = ("create", "patch", "replace", "delete")
                  ) -> tuple[DataFrame, DataFrame]:
    """Apply the valid changes of the given kinds: ``(new events table, per-change timeline)``."""
    return apply_validated(events, validated(changes), default_owner, kinds)


def apply_validated(events: DataFrame, cleaned: DataFrame, default_owner: str,
                    kinds: tuple[str, ...] = ("create", "patch", "replace", "delete")
                    ) -> tuple[DataFrame, DataFrame]:
    stream = change_stream(events, cleaned, default_owner, kinds)
    tl = _cut(_timeline(stream, events))
    return _final_rows(events, tl), tl


def apply_event_changes(events, changes, default_owner: str) -> DataFrame:
    return apply_changes(events, changes, default_owner)[0]


def patch_events(events, changes, default_owner: str) -> DataFrame:
    """Only patches: non-null fields replace, NULL never clears, empty patches change nothing."""
    return apply_changes(events, changes, default_owner, ("patch",))[0]


def upsert_events(events, changes, default_owner: str) -> DataFrame:
    """Only upserts with an id: whole-row replacement; unknown ids change nothing."""
    return apply_changes(events, changes, default_owner, ("replace",))[0]


def delete_events(events, changes, default_owner: str) -> tuple[DataFrame, DataFrame]:
    """Only deletes: ``(remaining events, change_seq/id/existed per delete)``."""
    table, tl = apply_changes(events, changes, default_owner, ("delete",))
    report = tl.select("change_seq", F.col("event_id").alias("id"), F.col("alive").alias("existed"))
    return table, report


def insert_events(events, changes, default_owner: str) -> DataFrame:
    """The new events of insert changes (and upserts without id), with fresh ids and defaults."""
    s = change_stream(events, validated(changes), default_owner, ("create",))
    return s.select(
        "change_seq", F.col("event_id").alias("id"), *FIELDS,
        F.col("submitted_at_utc").alias("created_at_utc"),
        F.col("submitted_at_utc").alias("updated_at_utc")
    ).withColumn("trail_days", F.col("trail_days").cast("int"))


def edit_outcomes(events, changes, default_owner: str) -> tuple[DataFrame, DataFrame]:
    """``(new events table, outcome per change)`` for a whole batch of changes.

    Outcomes: ``invalid`` (rejected, or an unknown op), ``not_found`` (the target did not exist
    when the change applied), ``deleted``, ``updated`` or ``inserted``.
    """
    cleaned = validated(changes)
    table, tl = apply_validated(events, cleaned, default_owner)
    applied = tl.select(
        "change_seq", "event_id",
        F.when(F.col("kind") == "create", "inserted")
         .when(~F.col("alive"), "not_found")
         .when(F.col("kind") == "delete", "deleted")
         .otherwise("updated").alias("outcome"))
    rejected = cleaned.filter(F.col("reject_reason").isNotNull()).select(
        "change_seq", F.col("target_id").alias("event_id"), F.lit("invalid").alias("outcome"))
    outcomes = applied.unionByName(rejected).select("change_seq", "outcome", "event_id")
    return table, outcomes


def list_events(events, owner: str | None = None, repo: str | None = None,
                limit: int | None = 50) -> DataFrame:
    """Events newest first by their time text, then id; optionally one owner and repository."""
    rows = events
    if owner:
        rows = rows.filter(F.col("owner") == owner)
    if repo:
        rows = rows.filter(F.col("repo") == repo)
    rows = rows.select(*EVENT_COLUMNS).orderBy(F.desc("event_time_utc"), F.desc("id"))
    return rows.limit(limit) if limit else rows


def _series_bounds(views: DataFrame, clones: DataFrame) -> DataFrame:
    days = views.select("repository_id", "day_utc").unionByName(clones.select("repository_id", "day_utc"))
    return days.groupBy("repository_id").agg(F.min("day_utc").alias("_first"),
                                             F.max("day_utc").alias("_last"))


def events_in_window(events, repositories, views, clones) -> DataFrame:
    """Per repository, its events whose day lies within the span of its series.

    A repository without series rows keeps all its events (NULL days included). ``event_day`` is
    the first ten characters of the event time read as a date, without zone conversion.
    """
    repos = repositories.select(F.col("id").alias("repository_id"), "owner", "repo")
    spans = repos.join(_series_bounds(views, clones), "repository_id", "left")
    ev = events.select("id", "owner", "repo", "event_time_utc", "title", "event_type", "trail_days",
                       day_prefix("event_time_utc").alias("event_day"))
    j = ev.join(spans, ["owner", "repo"])
    keep = F.col("_first").isNull() | F.col("event_day").between(F.col("_first"), F.col("_last"))
    return j.filter(keep).drop("_first", "_last")


def _label() -> Column:
    return F.coalesce(F.when(F.length("title") > 0, F.col("title")),
                      F.when(F.length("event_type") > 0, F.col("event_type")), F.lit("event"))


def _trail(placed: DataFrame, numbered: DataFrame, keys: list[str]) -> DataFrame:
    trail = F.coalesce(F.col("trail_days"), F.lit(DEFAULT_TRAIL_DAYS))
    ends = numbered.select(*keys, F.col("_idx").alias("_end_idx"), F.col("day_utc").alias("trail_end_day"))
    p = placed.withColumn("_end_idx", F.least(F.col("_idx") + trail, F.col("_n")))
    return p.join(ends, keys + ["_end_idx"]).withColumn(
        "calendar_end_day", F.date_add(F.col("event_day"), trail)).withColumn("label", _label())


def event_trails(events, repositories, views, clones) -> DataFrame:
    """Events placed on the all-repository daily series, with where each trail ends.

    The series has one row per day, so numbering it is a window over at most a few thousand
    rows (the archive's date span), not over the fact rows.
    """
    s = series(repositories, views, clones).select("day_utc").distinct()
    w = Window.orderBy("day_utc")
    numbered = s.select("day_utc", F.row_number().over(w).alias("_idx"),
                        F.count("*").over(Window.partitionBy()).alias("_n"))
    ev = events_in_window(events, repositories, views, clones).dropDuplicates(["id"])
    placed = ev.join(numbered.withColumnRenamed("day_utc", "event_day"), "event_day")
    out = _trail(placed, numbered, [])
    return out.select("id", "event_day", "trail_end_day", "calendar_end_day", "label")


def event_trails_by_repo(events, repositories, views, clones) -> DataFrame:
    """Each repository's events placed on its own series, in one job for all repositories."""
    s = series(repositories, views, clones).select("repository_id", "day_utc")
    per_repo = Window.partitionBy("repository_id")
    numbered = s.select("repository_id", "day_utc",
                        F.row_number().over(per_repo.orderBy("day_utc")).alias("_idx"),
                        F.count("*").over(per_repo).alias("_n"))
    ev = events_in_window(events, repositories, views, clones)
    placed = ev.join(numbered.withColumnRenamed("day_utc", "event_day"), ["repository_id", "event_day"])
    out = _trail(placed, numbered, ["repository_id"])
    return out.select("owner", "repo", "id", "event_day", "trail_end_day", "calendar_end_day", "label")


def event_lift(events, repositories, views, clones) -> DataFrame:
    """Traffic after each event against the same number of days just before it.

    For an event of a repository's window (see :func:`events_in_window`) with a readable day and
    trail ``t`` (3 if NULL): ``after`` covers ``[day, day + t]`` and ``before`` the ``t + 1`` days
    ending the day before; missing series days count 0. The join to the series is an equi-join on
    the repository with a range filter, so each event meets only its own repository's days.
    """
    ev = (events_in_window(events, repositories, views, clones)
          .filter(F.col("event_day").isNotNull())
          .withColumn("window_days", F.coalesce(F.col("trail_days"), F.lit(DEFAULT_TRAIL_DAYS)) + 1))
    s = series(repositories, views, clones).select(
        F.col("repository_id").alias("_rid"), "day_utc", "views", "clones")
    in_range = (F.col("_rid") == F.col("repository_id")) & F.col("day_utc").between(
        F.date_sub("event_day", F.col("window_days")), F.date_add("event_day", F.col("window_days") - 1))
    j = ev.join(s, in_range, "left")
    after = F.col("day_utc") >= F.col("event_day")
    before = F.col("day_utc") < F.col("event_day")

    def total(cond, measure):
        return F.coalesce(F.sum(F.when(cond, F.col(measure))), F.lit(0)).cast("bigint")

    g = j.groupBy("owner", "repo", "id", "event_day", "window_days").agg(
        total(before, "views").alias("before_views"), total(after, "views").alias("after_views"),
        total(before, "clones").alias("before_clones"), total(after, "clones").alias("after_clones"))
    return g.select("*", (F.col("after_views") - F.col("before_views")).alias("views_lift"),
                    (F.col("after_clones") - F.col("before_clones")).alias("clones_lift")).withColumn(
        "window_days", F.col("window_days").cast("int"))


def chart_selections(events, repositories, views, clones, windows: tuple[int, ...] = (14, 30, 90)) -> DataFrame:
    """Chart figures of all repositories, each owner and each repository, over all days and windows.

    A window is that many calendar days ending on the selection's own last series day. Daily rows are
    summed per selection and day before windows multiply them. Without a series, a selection has
    NULL bounds, zeros, and all its events.
    """
    scopes = F.explode(F.array(
        F.struct(F.lit("all").alias("scope"), F.lit("ALL").alias("owner"), F.lit("ALL").alias("repo")),
        F.struct(F.lit("owner").alias("scope"), F.col("owner").alias("owner"), F.lit("ALL").alias("repo")),
        F.struct(F.lit("repository").alias("scope"), F.col("owner").alias("owner"), F.col("repo").alias("repo"))))
    keys = ["scope", "owner", "repo"]

    def selected(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(scopes.alias("_s"), *columns).select("_s.*", *columns)

    every = F.explode(F.array(*[F.lit(n) for n in (None, *windows)])).alias("_n")
    chosen = (selected(repositories).distinct()
              .unionByName(repositories.sparkSession.createDataFrame([("all", "ALL", "ALL")], "scope string, owner string, repo string"))
              .distinct().select(*keys, every).withColumn("window_days", F.coalesce(F.col("_n").cast("string"), F.lit("all"))))
    daily = (selected(series(repositories, views, clones), "day_utc", *MEASURES)
             .groupBy(*keys, "day_utc").agg(*[F.sum(m).alias(m) for m in MEASURES]))
    last = daily.groupBy(*keys).agg(F.max("day_utc").alias("_last"))
    in_window = F.col("_n").isNull() | (F.col("day_utc") > F.date_sub("_last", F.col("_n")))
    figures = (daily.join(last, keys).select("*", every).where(in_window)
               .withColumn("window_days", F.coalesce(F.col("_n").cast("string"), F.lit("all")))
               .groupBy(*keys, "window_days").agg(
                   F.min("day_utc").alias("first_day"), F.max("day_utc").alias("last_day"), F.count("*").alias("series_days"),
                   *[F.sum(m).alias(m) for m in MEASURES],
                   F.greatest(F.lit(1), F.max("views"), F.max("clones")).alias("y_max")))
    # Events are counted per day first, so a selection's windows meet days and not single events.
    event_days = (selected(events.withColumn("event_day", day_prefix("event_time_utc")), "event_day")
                  .groupBy(*keys, "event_day").agg(F.count("*").alias("n")))
    bounded = chosen.drop("_n").join(figures, [*keys, "window_days"], "left")
    counted = (bounded.select(*keys, "window_days", "first_day", "last_day").join(event_days, keys)
               .where(F.col("first_day").isNull() | F.col("event_day").between(F.col("first_day"), F.col("last_day")))
               .groupBy(*keys, "window_days").agg(F.sum("n").alias("events")))
    zero = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("series_days", *MEASURES)]
    return bounded.join(counted, [*keys, "window_days"], "left").select(
        *keys, "window_days", "first_day", "last_day", *zero,
        F.coalesce("y_max", F.lit(1)).cast("bigint").alias("y_max"), F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))
