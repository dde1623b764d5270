"""Complaint versioning: latest-version selection, upserts, reconciliation and change history.

An update is one full version of a complaint. Versions are ordered by ``revised_at`` and then
``update_id``, never by arrival time, and any update supersedes a bulk-loaded row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    sha2,
    struct,
    unhex,
    when,
)

from plaintscope.operators.cleaning import drop_incomplete, is_complete
from plaintscope.operators.keyed import (
    first_per_key,
    semi_join,
    filter_superseding_rows,
    upsert_by_key,
)
from plaintscope.operators.lookup import broadcast_if_small
from plaintscope.operators.ordered import SLICE, with_range_slices
from plaintscope.runtime.scratch import materialize
from plaintscope.schema import FIELDS

VERSION_ORDER = ("revised_at", "update_id")

_MICROSECONDS_PER_HOUR = 3_600_000_000


def usable_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that have every required field."""
    return drop_incomplete(updates)


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that are missing a required field."""
    return updates.filter(~is_complete())


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each complaint."""
    return first_per_key(
        versions, ["complaint_id"], [desc(name) for name in VERSION_ORDER]
    )


def get_newer_versions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each complaint's latest valid update, unless ``stored`` has it or a later version.

    The result has the complaint fields present in ``stored``, plus the version ordering columns.
    """
    fields = [name for name in FIELDS if name in stored.columns]
    latest_updates = get_latest_versions(
        usable_updates(updates).selectExpr(*fields, *VERSION_ORDER)
    )
    if "update_id" not in stored.columns:
        return latest_updates
    return filter_superseding_rows(
        latest_updates,
        stored.filter("update_id IS NOT NULL"),
        "complaint_id",
        VERSION_ORDER,
    )


def apply_updates(complaints: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each complaint's latest valid update into the bulk-loaded complaints."""
    latest_updates = materialize(get_latest_versions(usable_updates(updates)))
    return upsert_by_key(complaints, latest_updates, "complaint_id")


def compute_row_deltas(
    stored: DataFrame, latest_updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows that upserting ``latest_updates`` adds (``weight`` 1) and removes (-1)."""
    replaced = semi_join(stored, latest_updates, "complaint_id")
    return latest_updates.selectExpr(*columns, "1 AS weight").union(
        replaced.selectExpr(*columns, "-1")
    )


def reconcile(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Return the complaints added, removed or changed in ``export`` relative to ``stored``.

    Narratives are compared by their SHA-256 digests to avoid shuffling the full text.
    """
    digest = unhex(sha2("narrative", 256))
    old = stored.withColumn("narrative", digest).alias("old")
    new = export.withColumn("narrative", digest).alias("new")
    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in sorted(FIELDS[1:])
    )
    status_expr = """CASE
        WHEN old.complaint_id IS NULL THEN 'added'
        WHEN new.complaint_id IS NULL THEN 'removed'
        ELSE 'changed'
    END"""
    return (
        old.join(new, expr("old.complaint_id = new.complaint_id"), "full")
        .selectExpr(
            "coalesce(old.complaint_id, new.complaint_id) AS complaint_id",
            f"{status_expr} AS status",
            f"if({status_expr} = 'changed', concat_ws(',', {diff_exprs}), NULL) AS changed_fields",
        )
        .filter("changed_fields IS DISTINCT FROM ''")
    )


def build_response_history(complaints: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each complaint's ``company_response``, one row per spell.

    A spell is a run of consecutive versions with the same response. ``valid_from`` is null for a
    spell that starts with the stored row, and ``valid_to`` is null for the current spell. One
    complaint may have too many versions for a single task, so spells are computed within range
    partitions (slices) of the version order and then merged across slice boundaries.
    """
    columns = ("complaint_id", "company_response")
    revisions = materialize(
        usable_updates(updates).select(*columns, *VERSION_ORDER).distinct()
    )
    revised_ids = broadcast_if_small(
        materialize(revisions.select("complaint_id").distinct())
    )
    stored = complaints.select(*columns)

    versions = revisions.unionByName(
        stored.join(revised_ids, "complaint_id", "semi"), allowMissingColumns=True
    )
    spells = _merge_adjacent_runs(
        _find_runs_per_slice(
            with_range_slices(versions, "complaint_id", *VERSION_ORDER)
        )
    )
    unrevised = stored.join(revised_ids, "complaint_id", "anti").selectExpr(
        "*", "1 AS spell", "1L AS versions"
    )
    return spells.unionByName(unrevised, allowMissingColumns=True)


def count_response_transitions(history: DataFrame) -> DataFrame:
    """Count the transitions between statuses in the output of :func:`build_response_history`.

    ``mean_hours`` is the mean time spent in the earlier status, over spells with a known start.
    """
    spells = materialize(history.filter("spell > 1 OR valid_to IS NOT NULL"))
    from_spells = spells.filter("valid_to IS NOT NULL").selectExpr(
        "complaint_id",
        "spell + 1 AS spell",
        "company_response AS from_response",
        f"(unix_micros(valid_to) - unix_micros(valid_from)) / {_MICROSECONDS_PER_HOUR} AS hours",
    )
    to_spells = spells.selectExpr(
        "complaint_id", "spell", "company_response AS to_response"
    )
    return (
        from_spells.join(to_spells, ["complaint_id", "spell"])
        .groupBy("from_response", "to_response")
        .agg(count("*").alias("transitions"), avg("hours").alias("mean_hours"))
    )


def _find_runs_per_slice(versions: DataFrame) -> DataFrame:
    """Find runs of the same response within each complaint and slice, numbered by ``run``."""
    slice_window = Window.partitionBy("complaint_id", SLICE).orderBy(*VERSION_ORDER)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = versions.withColumns(
        {
            "place": row_number().over(slice_window),
            "end_place": count("*").over(full_slice_window) + 1,
            "response_before": lag("company_response").over(slice_window),
        }
    ).filter("place = 1 OR company_response IS DISTINCT FROM response_before")
    return run_starts.select(
        "complaint_id",
        SLICE,
        "company_response",
        row_number().over(slice_window).alias("run"),
        col("revised_at").alias("valid_from"),
        lead("revised_at").over(slice_window).alias("valid_to"),
        (coalesce(lead("place").over(slice_window), "end_place") - col("place")).alias(
            "versions"
        ),
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge runs that continue across a slice boundary, and number each complaint's spells."""
    runs = materialize(runs)
    is_boundary_run = expr("run = 1 OR valid_to IS NULL")
    boundary_window = Window.partitionBy("complaint_id").orderBy(SLICE, "run")

    response = struct("company_response")
    is_new_spell = ~lag(response).over(boundary_window).eqNullSafe(response)
    spell_increment = when(expr("run = 1"), is_new_spell.cast("int")).otherwise(
        expr("run - 1")
    )
    valid_to = coalesce("valid_to", lead("valid_from").over(boundary_window))
    boundary_runs = (
        runs.filter(is_boundary_run)
        .withColumns({"step": spell_increment, "valid_to": valid_to})
        .withColumn("spell", F.sum("step").over(boundary_window).cast("int"))
    )
    boundary_spells = boundary_runs.groupBy(
        "complaint_id", "spell", "company_response"
    ).agg(
        min_by("valid_from", SLICE).alias("valid_from"),
        max_by("valid_to", SLICE).alias("valid_to"),
        F.sum("versions").alias("versions"),
    )

    first_spells = boundary_runs.filter("run = 1").select(
        "complaint_id", SLICE, "spell"
    )
    interior_spells = (
        runs.filter(~is_boundary_run)
        .join(first_spells, ["complaint_id", SLICE])
        .withColumn("spell", expr("spell + run - 1"))
        .drop(SLICE, "run")
    )
    return boundary_spells.unionByName(interior_spells)
