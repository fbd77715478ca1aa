"""Project metadata extracted from scheduler replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    col,
    count,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from storekeep.functions.html import extract_paragraphs, plain_text
from storekeep.functions.json_text import json_field, json_list
from storekeep.functions.text import is_non_empty, null_to_empty
from storekeep.operators.replies import REPLY_ORDER, usable_replies
from storekeep.operators.runs import PROJECT_KEY

DIMENSION_KINDS = ("projects", "project_page", "flows", "schedule")


def first_flow(body: Column) -> Column:
    """Extract the first flow ID from a ``flows`` reply. This flow represents the project."""
    return get(json_list(body, "flows", "struct<flowId: string>"), 0)["flowId"]


def cron_expression(body: Column) -> Column:
    """Extract the cron expression from a ``schedule`` reply."""
    return json_field(body, "schedule", "struct<cronExpression: string>")[
        "cronExpression"
    ]


def parse_graph_nodes(body: Column) -> Column:
    """Parse the jobs in a ``graph`` reply, each with its ``id`` and upstream dependencies (``in``)."""
    return json_list(body, "nodes", "struct<id: string, `in`: array<string>>")


def description(page: Column) -> Column:
    """Extract the plain-text description from a ``project_page`` reply."""
    return plain_text(array_join(extract_paragraphs(page, "project-description"), " "))


# Maps each reply kind to its output column and the function that extracts it from the body.
_FACTS = {
    "flows": ("flow_id", first_flow),
    "schedule": ("cron_expression", cron_expression),
    "project_page": ("project_desc", description),
    "graph": ("job_ids", lambda body: array_compact(parse_graph_nodes(body)["id"])),
}


def project_mentions(replies: DataFrame, *kinds: str) -> DataFrame:
    """Parse usable replies of the given kinds into one typed row per reply and project.

    A ``projects`` reply yields a row with ``pos`` and ``project_id`` for each project it lists. ``flows`` provides
    ``flow_id``, ``schedule`` provides ``cron_expression``, ``project_page`` provides ``project_desc`` and
    ``graph`` provides ``job_ids``.
    """
    kind, body = col("kind"), col("body")
    fields = {
        name: when(kind == source, parse(body))
        for source, (name, parse) in _FACTS.items()
        if source in kinds
    }
    requested = struct(
        lit(None).cast("bigint").alias("projectId"),
        col("project_name").alias("projectName"),
    )
    listed = json_list(
        body, "projects", "struct<projectId: bigint, projectName: string>"
    )
    projects = posexplode(
        when(kind == "projects", listed).otherwise(array(requested))
    ).alias("pos", "subject")
    reply_cols = ["site_id", "kind", *REPLY_ORDER]
    project_cols = [
        col("subject.projectName").alias("project_name"),
        col("subject.projectId").alias("project_id"),
    ]
    return (
        usable_replies(replies, *kinds)
        .withColumns(fields)
        .select(*reply_cols, *fields, projects)
        .select(*reply_cols, "pos", *project_cols, *fields)
        .filter(col("project_name").isNotNull())
    )


def project_facts(replies: DataFrame, *kinds: str) -> DataFrame:
    """Return one row per project with its latest :func:`project_mentions` value per kind and a ``listed`` flag.

    All kinds share one scan and one shuffle. Only the extracted values are shuffled, not the reply bodies.
    """
    kind = col("kind")
    sources = {"project_id": "projects"} | {
        name: source for source, (name, _) in _FACTS.items() if source in kinds
    }
    sort_key = struct(*REPLY_ORDER, "pos")
    latest_values = (
        max_by(name, when(kind == source, sort_key)).alias(name)
        for name, source in sources.items()
    )
    mentions = project_mentions(replies, *kinds)
    return mentions.groupBy(*PROJECT_KEY).agg(
        bool_or(kind == "projects").alias("listed"), *latest_values
    )


def listed_projects(replies: DataFrame, *kinds: str) -> DataFrame:
    """Return :func:`project_facts` for the projects listed by the scheduler."""
    return project_facts(replies, "projects", *kinds).filter("listed").drop("listed")


def project_dimension(replies: DataFrame) -> DataFrame:
    """Return each listed project with its ID, description, flow and cron expression. Missing values become ''."""
    attribute_cols = ("project_id", "project_desc", "flow_id", "cron_expression")
    return listed_projects(replies, *DIMENSION_KINDS).select(
        *PROJECT_KEY,
        *(
            null_to_empty(col(name).cast("string")).alias(name)
            for name in attribute_cols
        )
    )


def is_scheduled() -> Column:
    """Check whether a project has both a flow and a cron expression."""
    return is_non_empty("flow_id") & is_non_empty("cron_expression")


def resolve_requests(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Count requests per project, flag ``known`` projects and look up their flow ('' if they have none)."""
    known_projects = listed_projects(replies, "flows").select(
        *PROJECT_KEY, null_to_empty("flow_id").alias("flow_id")
    )
    return (
        requests.groupBy(*PROJECT_KEY)
        .agg(count("*").alias("requests"))
        .join(known_projects, list(PROJECT_KEY), "left")
        .select(
            *PROJECT_KEY,
            "requests",
            col("flow_id").isNotNull().alias("known"),
            "flow_id"
        )
    )


def migration_steps(replies: DataFrame, archives: DataFrame) -> DataFrame:
    """Generate the steps to migrate each listed project to another scheduler.

    Every project gets a create step. It also gets an upload step if it has an ``archive_path`` in ``archives``,
    and a schedule step if it has a flow and a cron expression.
    """
    null_string = lit(None).cast("string")

    def build_step(number: int, action: str, flow: Column, detail: Column) -> Column:
        return struct(
            lit(number).alias("step"),
            lit(action).alias("action"),
            flow.alias("flow_id"),
            detail.alias("detail"),
        )

    steps = array(
        build_step(1, "create", null_string, null_string),
        when(
            col("archive_path").isNotNull(),
            build_step(2, "upload", null_string, col("archive_path")),
        ),
        when(
            is_scheduled(),
            build_step(3, "schedule", col("flow_id"), col("cron_expression")),
        ),
    )
    return (
        listed_projects(replies, "flows", "schedule")
        .join(archives, list(PROJECT_KEY), "left")
        .select(*PROJECT_KEY, inline(array_compact(steps)))
    )
