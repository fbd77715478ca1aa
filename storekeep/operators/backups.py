"""Retention planning, gap detection and change detection for dated backup folders."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    get,
    inline,
    lag,
    lead,
    left,
    length,
    lit,
    row_number,
    split,
    struct,
    try_sum,
    when,
)

from storekeep.functions.times import day_key, parse_day_key
from storekeep.operators.runs import PROJECT_KEY
from storekeep.operators.skew import balanced_join, filter_by_keys

DATASET_KEY = ("site_id", "dataset")
FOLDER = (*DATASET_KEY, "folder")

# The dataset that holds a daily <project name>.zip of every scheduler project.
ARCHIVES_DATASET = "archives"
ARCHIVE_SUFFIX = ".zip"


def parse_folder_date() -> Column:
    """Parse the folder name as a date, returning null if it is not one."""
    return parse_day_key(col("folder"))


def backup_listing(entries: DataFrame, site_id: int) -> DataFrame:
    """Convert the entries of a ``<dataset>/<folder>/...`` tree to ``backup_files`` rows, including empty folders."""
    path_parts = split("path", "/", 3)
    listing = entries.select(
        lit(site_id).cast("bigint").alias("site_id"),
        *(
            get(path_parts, depth).alias(name)
            for depth, name in enumerate(["dataset", "folder", "file_path"])
        ),
        "size_bytes",
        "modified_at",
        "is_folder",
    )
    files = listing.filter(~col("is_folder") & col("file_path").isNotNull())
    folders = listing.filter(
        col("is_folder") & col("folder").isNotNull() & col("file_path").isNull()
    )
    empty_folders = folders.join(
        files.select(*FOLDER).distinct(), list(FOLDER), "left_anti"
    )
    return files.unionByName(empty_folders).drop("is_folder")


def _deduplicate_files(listing: DataFrame) -> DataFrame:
    """Return one row per file, with its largest listed size. An empty folder keeps its row with a null path."""
    max_size = F.max(when(col("file_path").isNotNull(), col("size_bytes")))
    return listing.groupBy(*FOLDER, "file_path").agg(max_size.alias("size_bytes"))


def retention_plan(listing: DataFrame, keep_count: int) -> DataFrame:
    """Mark each dataset's latest ``keep_count`` dated folders 'keep' and the older ones 'expire'.

    Retention is by count rather than age, so a dataset whose backups have stopped keeps its latest ones.
    Folders whose names are not dates are marked 'ignore'.
    """
    if keep_count < 0:
        raise ValueError("the number of folders to keep cannot be negative")
    folders = (
        _deduplicate_files(listing)
        .groupBy(*FOLDER)
        .agg(
            count("file_path").alias("files"),
            try_sum(coalesce("size_bytes", lit(0))).alias("total_bytes"),
        )
        .withColumn("undated", when(parse_folder_date().isNull(), col("folder")))
    )
    # A dataset has at most one dated folder per day. Undated ones are unbounded, so each gets its own window partition.
    age_rank = row_number().over(
        Window.partitionBy(*DATASET_KEY, "undated").orderBy(desc("folder"))
    )
    action = (
        when(col("undated").isNotNull(), "ignore")
        .when(age_rank <= keep_count, "keep")
        .otherwise("expire")
    )
    return folders.select(*FOLDER, action.alias("action"), "files", "total_bytes")


def removal_list(listing: DataFrame, plan: DataFrame) -> DataFrame:
    """Return every folder that a :func:`retention_plan` marks 'expire', with each of its files."""
    return _deduplicate_files(
        filter_by_keys(listing, plan.filter(col("action") == "expire").select(*FOLDER))
    )


def snapshot_gaps(listing: DataFrame, end_date: date) -> DataFrame:
    """Return the date ranges without a non-empty file, from each dataset's first snapshot through ``end_date``."""
    snapshot_days = (
        listing.filter(col("file_path").isNotNull())
        .groupBy(*FOLDER)
        .agg(when(F.max("size_bytes") > 0, parse_folder_date()).alias("day"))
        .filter(col("day") <= lit(end_date))
    )
    next_day = lead("day").over(Window.partitionBy(*DATASET_KEY).orderBy("day"))
    gap_end = coalesce(date_sub(next_day, 1), lit(end_date))
    return (
        snapshot_days.withColumn("gap_end", gap_end)
        .filter(col("gap_end") > col("day"))
        .select(
            *DATASET_KEY,
            date_add("day", 1).alias("gap_start"),
            "gap_end",
            datediff("gap_end", "day").alias("missing_days"),
            (col("gap_end") == lit(end_date)).alias("ongoing"),
        )
    )


def archive_copies(listing: DataFrame) -> DataFrame:
    """Return each listed archive's project, ``day`` (null for an undated folder) and ``good`` flag (non-empty)."""
    path = col("file_path")
    return listing.filter(
        (col("dataset") == ARCHIVES_DATASET) & path.endswith(ARCHIVE_SUFFIX)
    ).select(
        "site_id",
        left(path, length(path) - len(ARCHIVE_SUFFIX)).alias("project_name"),
        parse_folder_date().alias("day"),
        (col("size_bytes") > 0).alias("good"),
    )


def get_latest_archives(listing: DataFrame) -> DataFrame:
    """Return the ``archive_path`` of each project's latest non-empty archive, or null if none is in a dated folder."""
    path = concat(day_key(F.max("day")), lit("/"), "project_name", lit(ARCHIVE_SUFFIX))
    return (
        archive_copies(listing)
        .filter("good")
        .groupBy(*PROJECT_KEY)
        .agg(path.alias("archive_path"))
    )


def audit_archives(projects: DataFrame, listing: DataFrame, day: date) -> DataFrame:
    """Classify each project's archive for ``day`` as 'ok', 'empty' or 'missing', and count non-empty copies to date."""
    as_of = lit(day)
    valid_day = when(col("good"), col("day"))
    history = (
        archive_copies(listing.filter(col("folder") <= f"{day:%Y%m%d}"))
        .groupBy(*PROJECT_KEY)
        .agg(
            count_distinct(valid_day).alias("good_copies"),
            F.max(valid_day).alias("last_good_day"),
            F.max("day").alias("last_day"),
        )
    )
    state = (
        when(col("last_good_day") == as_of, "ok")
        .when(col("last_day") == as_of, "empty")
        .otherwise("missing")
    )
    return projects.join(history, list(PROJECT_KEY), "left").select(
        *PROJECT_KEY,
        state.alias("state"),
        coalesce("good_copies", lit(0)).alias("good_copies"),
        "last_good_day",
        datediff(as_of, "last_good_day").alias("age_days"),
    )


def diff_consecutive_folders(listing: DataFrame, dataset: str) -> DataFrame:
    """Return the files 'added', 'removed' or 'resized' between a dataset's consecutive dated folders, per site.

    Each row is exploded into two, as the new side of its own folder's diff and the old side of the next, so that
    one aggregation compares all folders.
    """
    dataset_df = listing.filter(col("dataset") == dataset)
    site_window = Window.partitionBy("site_id").orderBy("folder")
    adjacent_folders = (
        dataset_df.select("site_id", "folder")
        .filter(parse_folder_date().isNotNull())
        .distinct()
        .withColumns(
            {
                "before": lag("folder").over(site_window),
                "after": lead("folder").over(site_window),
            }
        )
    )
    files = dataset_df.filter(col("file_path").isNotNull()).select(
        "site_id", "folder", "file_path", "size_bytes"
    )
    diff_sides = array(
        struct(
            col("before").alias("older"),
            col("folder").alias("newer"),
            lit(True).alias("is_new"),
        ),
        struct(
            col("folder").alias("older"),
            col("after").alias("newer"),
            lit(False).alias("is_new"),
        ),
    )
    is_new = col("is_new")
    old_size = F.max(when(~is_new, col("size_bytes")))
    new_size = F.max(when(is_new, col("size_bytes")))
    change_type = (
        when(bool_and(is_new), "added")
        .when(bool_and(~is_new), "removed")
        .when(old_size != new_size, "resized")
    )
    return (
        balanced_join(files, adjacent_folders, ["site_id", "folder"])
        .select("site_id", "file_path", "size_bytes", inline(diff_sides))
        .dropna(subset=["older", "newer"])
        .groupBy(
            "site_id",
            col("newer").alias("folder"),
            "file_path",
            col("older").alias("previous_folder"),
        )
        .agg(
            change_type.alias("difference"),
            old_size.alias("old_size"),
            new_size.alias("new_size"),
        )
        .filter(col("difference").isNotNull())
    )
