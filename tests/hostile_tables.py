"""A small adversarial dataset that satisfies key and not-null constraints but violates every other assumption.

All data is synthetic, including the truncated responses, logs and SQL statements. Values are sampled from short
lists so that ties, duplicates and near matches are common.
"""

import itertools
import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storekeep.operators.dictionary import CURATED_CELLS
from storekeep.sources.tables import SCHEMAS

LONG_MAX = 2**63 - 1
SITES = [1, 1, 2, 3]
PROJECTS = ["load", "Load", "日批", "a b", "", "x.zip", "idle"]
FLOWS = ["main", "Main", "a&b", "", "\N{PACKAGE}", "\N{FULLWIDTH TILDE}"]
JOBS = ["start", "j1", "", "a.b"]
TABLES = [
    *(
        "ods_a_dd_f",
        "ods_b_dd_f",
        "a",
        "A",
        "b",
        "dwd_c",
        "dim",
        "dmz_d",
        "dws_e",
        "approved",
        "tmp_f",
        "ODS_g",
    ),
    *(
        "it's",
        'q`r"s',
        "My_Hyperlinks",
        " padded",
        "\N{PACKAGE}",
        "\N{FULLWIDTH TILDE}",
        "50%",
    ),
]
COLUMNS = [
    "id",
    "ID",
    "name",
    "Été",
    "a b",
    'q"',
    "t`s",
    "名称",
    "amount",
    "data_create_time",
    "x.y",
]
TEXTS = [
    None,
    None,
    "",
    " ",
    "plain",
    "it's",
    'a "b"',
    "c:\\new\\",
    "\\N",
    "a|b\r\nc",
    "\N{PACKAGE}",
    "${x}",
    "%s {y}",
]
PADDINGS = ["", "", "", " ", "\t", "\xa0", "\N{IDEOGRAPHIC SPACE}", "\x85"]
NUMBERS = [
    None,
    "",
    "-1",
    " 7",
    "7.0",
    "+7",
    "1,000",
    "7\n",
    "007",
    "٣",
    str(LONG_MAX),
    str(-LONG_MAX),
    "9" * 20,
]
CRONS = [
    None,
    "",
    "0 0 1 * * ?",
    "0 0 1 * * ? ",
    "0 */15 2-4 ? apr MON-fri 2024",
    "0 0 1 L * ?",
]
MIDNIGHT = datetime(2024, 3, 31)
MIDNIGHT_MS = int(MIDNIGHT.replace(tzinfo=UTC).timestamp()) * 1000


class AdversarialTables(random.Random):
    """Test data generator with one method per table, named after the table whose rows it yields."""

    def write(self, output_dir: Path) -> str:
        """Write all tables as Parquet and return the output directory."""
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            rows = [
                dict(zip(schema.names, row, strict=True))
                for row in getattr(self, name)()
            ]
            self.shuffle(rows)
            pq.write_table(
                pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
            )
        return str(output_dir)

    def _any(self, *values):
        return self.choice(values)

    def _padded(self, names):
        return self.choice(PADDINGS) + self.choice(names) + self.choice(PADDINGS)

    def _poll(self):
        return MIDNIGHT + timedelta(
            minutes=self._any(-9, -6, -3, -1, 0, 2, 5, 8, 12),
            microseconds=self._any(0, 0, 1),
        )

    def execution_flows(self):
        for exec_id in range(900):
            start = (
                MIDNIGHT_MS
                + self.randint(-40, 12) * 7_200_000
                + self._any(0, 0, -1, 1, 120_000)
            )
            end = self._any(
                None,
                -1,
                start - 5,
                start,
                start + 1,
                start + 300_000,
                start + 7_200_000,
                start + 172_800_000,
            )
            status = self._any(50, 50, 50, 70, 70, 60, 80, 30, 110, 7, None)
            flow_key = (
                self.choice(SITES),
                self.choice(PROJECTS[:-1]),
                self.choice(FLOWS),
            )
            timestamps = (
                self._any(start - 999, start - 999, None, -1),
                self._any(*[start] * 8, None, -1),
                end,
            )
            yield exec_id, *flow_key, status, self._any("ann", None), *timestamps

    def job_logs(self):
        timestamp = "2024-03-31 00:00:00"
        for _ in range(2500):
            job = self.choice(JOBS)
            lines = [
                *(
                    f"{timestamp} ERROR - {job} died 12 times in axb",
                    f"{timestamp} ERROR - ",
                    f"{timestamp} ERROR - a\rb\r",
                ),
                *(
                    f"{timestamp} INFO - no ERROR - here",
                    "\tat x.Y(Y.java:1)",
                    "\N{PACKAGE}" * 19 + " ERROR - wide",
                ),
            ]
            text = "".join(
                self.choice(lines) + self._any("\n", "\r\n", "\n", "")
                for _ in range(self.randint(0, 3))
            )
            yield self.randrange(950), job, MIDNIGHT + timedelta(
                seconds=self._any(0, 1)
            ), self._any(text, text, None)

    def _json_body(self, kind):
        def random_list(factory):
            return self._any(
                None,
                [],
                *[
                    [
                        self._any(None, {}, *[factory()] * 8)
                        for _ in range(self.randint(1, 4))
                    ]
                ]
                * 8,
            )

        def make_execution():
            return {
                "execId": self._any(None, *range(9)),
                "status": self._any("OK", None),
                "startTime": 5,
                "endTime": -1,
            }

        return {
            "projects": {
                "projects": random_list(
                    lambda: {
                        "projectId": self._any(1, 2, None),
                        "projectName": self.choice(PROJECTS),
                    }
                )
            },
            "flows": {"flows": random_list(lambda: {"flowId": self.choice(FLOWS)})},
            "schedule": {
                "schedule": self._any(
                    None, *[{"cronExpression": self.choice(CRONS)}] * 5
                )
            },
            "executions": {
                "projectId": self._any(LONG_MAX, None),
                "executions": random_list(make_execution),
            },
            "graph": {
                "nodes": random_list(
                    lambda: {
                        "id": self.choice(JOBS),
                        "in": self.sample([*JOBS, None, "gone"], 2),
                    }
                )
            },
        }.get(kind, {})

    def _page_body(self, captured_at):
        def make_table_row():
            flow = self._any(
                "main",
                "Main",
                " a&amp;b\n",
                "<b></b>",
                "&#x1F4E6;",
                "&amp;lt;",
                "a&nbsp; b",
                "never",
            )
            start = f"{captured_at + timedelta(self._any(1, 1, 2)):%Y-%m-%d} 0{self.randrange(9)}:00:00"
            cells = ["1", "2", f"<a href='x'>{flow}</a>", "4", "5", "6", f" {start}"][
                : self._any(7, 7, 7, 7, 3, 0)
            ]
            return (
                self._any("<tr>", "<TR class=x>")
                + "".join(f"<Td>{cell}</tD>" for cell in cells)
                + "</tr>"
            )

        def make_paragraph():
            attrs = self._any(
                'id="project-description"',
                "class=a ID='project-description-2'",
                'data-id="project-description"',
            )
            return f"<P {attrs}>{self._any(' a <i>b</i>', '&lt;p&gt;', '', '日&#25209;')}</p>"

        templates = ["{}"] * 12 + [
            "<!-- {} -->",
            "<SCRIPT>'{}'</script>",
            "<tr><td>open{}",
            "<!-- {}",
        ]
        fragments = (
            self.choice(templates).format(self._any(make_table_row, make_paragraph)())
            for _ in range(6)
        )
        return "<html><track>" + "".join(fragments) + self._any("</html>", "</HTML>")

    def scheduler_replies(self):
        kinds = (
            "projects",
            "flows",
            "schedule",
            "executions",
            "graph",
            "schedule_page",
            "project_page",
            "Flows",
        )
        for reply_id in range(1200):
            kind = self.choice(kinds)
            captured_at = MIDNIGHT + timedelta(
                self._any(-40, -2, -1, 0, 0, 0, 1), self._any(0, 0, 60, 4000, 86_399)
            )
            body = (
                self._page_body(captured_at)
                if "page" in kind
                else json.dumps(self._json_body(kind), indent=1)
            )
            malformed_body = self._any(
                None,
                "",
                body[:-1],
                body[: len(body) // 2],
                f"{body} x",
                f"[{body}]",
                "{'a': 1}",
                "null",
            )
            request = (self._any(*PROJECTS, None), self._any("main", "", None))
            response = (
                self._any(*[200] * 8, 500, None),
                self._any(*[body] * 4, f"\n {body} ", malformed_body),
            )
            yield reply_id, self.choice(SITES), kind, *request, captured_at, *response

    def catalog_tables(self):
        schemas = [
            ("mysql", "front"),
            ("hive", "dw"),
            ("gp", "public"),
            ("gp", "dw"),
            ("hive", ""),
        ]
        for table_id, (site, schema, name) in enumerate(
            itertools.product((1, 2, 4), schemas, TABLES)
        ):
            params = [
                (
                    self._any("numRows", "rawDataSize", "numrows", None),
                    self.choice(NUMBERS),
                )
                for _ in range(3)
            ]
            if self.random() < 0.8:
                yield table_id, site, *schema, name, self.choice(TEXTS), self._any(
                    params, [*params, None], [], None
                )

    def catalog_columns(self):
        types = [
            ("int", "int"),
            ("INT", "int(11)"),
            ("text", "string"),
            ("x", "numeric(2) daterange character varying"),
        ]
        defaults = [*TEXTS, "nextval('s')", "now()", "'unknown'", "NOW()"]
        for table_id in range(300):
            for ordinal in self.sample(range(-2, 14), self._any(0, 1, 2, 5, 8, 12)):
                metadata = (
                    self._any(True, False, None),
                    self.choice(defaults),
                    self.choice(TEXTS),
                )
                yield table_id, ordinal, self.choice(COLUMNS), *self.choice(
                    types
                ), *metadata

    def dictionary_rows(self):
        for site, workbook in [
            (1, "script"),
            (1, "manual"),
            (2, "manual"),
            (3, "script"),
            (4, "script"),
            (1, "draft"),
        ]:
            for row_no in self.sample(range(2, 60), 3 if site == 4 else 25):
                formula = f"""=HyperLink("#'s'!A1", "{self._padded(TABLES)}", 3)"""
                name = self._any(
                    *[self._padded(TABLES)] * 6,
                    formula,
                    formula,
                    self._any(None, " ", "hyperlink lost"),
                )
                sources = self._any(",", "，", "\n", ", ,").join(
                    self._padded([*TABLES, "outside"]) for _ in range(2)
                )
                cells = {cell: self.choice(TEXTS) for cell in CURATED_CELLS} | {
                    "table_type": self._any("GP", "gp", "Hive", "Hive&GP", " GP", None),
                    "schedule_name": self._any(
                        self._padded(PROJECTS), self._padded(PROJECTS), None
                    ),
                    "source_table": self._any(sources, sources, None),
                }
                category, table_type, *remaining_cells = cells.values()
                serial = self._any("ods_1", "dm_2_3", "tmp_4", "12", "_5", None)
                link = self._any(None, None, "'s t'!A1", "s!A1!", "'", "it's", "")
                sheet = self._any(None, [], [("a", "int", None), None])
                leading_cells = (
                    serial,
                    self._any(None, None, "dim", ""),
                    category,
                    table_type,
                    name,
                    self.choice(TEXTS),
                )
                yield site, workbook, row_no, *leading_cells, *remaining_cells, link, sheet

    def name_lists(self):
        table_lists = (
            "ingest_deny",
            "mysql_allow",
            "hive_deny",
            "gp_allow",
            "manual_deny",
            "count_watch",
        )
        for _ in range(250):
            yield self.choice(SITES), self.choice(table_lists), self._any(
                *TABLES, self._padded(TABLES), None
            ), None
            request = (
                self._any(*[self._padded(PROJECTS)] * 8, "nobody", None),
                self._any(*[self._padded(JOBS)] * 8, None),
            )
            yield self.choice(SITES), self._any("run_request", "log_request"), *request

    def count_history(self):
        for _ in range(500):
            name = self._any(
                "execution_flows", "backup_files", *TABLES[:5], *TABLES[-3:]
            )
            row_count = self._any(
                None, 0, 3, 3, 160, 160, 160, 80, 79, 240, 241, -3, -160, 10**15
            )
            stored_at = self._any(
                None, MIDNIGHT, MIDNIGHT, datetime(2024, 3, 10, 2, 30, 0, 7)
            )
            day = date(2024, 3, 31) - timedelta(self._any(*range(-1, 8), 45))
            yield self._any(*SITES, 9), name, self.choice(
                TEXTS
            ), row_count, day, stored_at

    def data_grow_info(self):
        invalid_times = [
            None,
            "",
            "2024-02-30 00:00:00",
            "2024-03-31",
            "2024-03-31 24:00:00",
            "2024-3-31 00:00:00",
        ]
        for _ in range(900):
            table_id = self._any(*range(19, 38), 999)
            sampled_at = MIDNIGHT - timedelta(
                self._any(-1, 0, 0, 1, 1, *range(2, 75, 6)), self._any(0, 0, -3600)
            )
            size = (
                self._any("5", "9" * 14, str(self.randrange(10**6)))
                if table_id % 4
                else "5"
            )
            values = [str(sampled_at), str(self.randrange(9)), size]
            if table_id % 2 and self.random() < 0.4:
                values = [
                    self._any(values[0], values[0], self.choice(invalid_times)),
                    self.choice(NUMBERS),
                    self.choice(NUMBERS),
                ]
            yield table_id, *values

    def lock_samples(self):
        for _ in range(1000):
            lock = (
                self._any(*range(8, 18), None),
                self._any(*range(38, 47), 133, 999, None),
            )
            row = (
                self.choice(SITES),
                self._poll(),
                *lock,
                self._any("ShareLock", "ExclusiveLock"),
                self.random() < 0.6,
            )
            yield from [row] * self._any(1, 1, 1, 2)

    def session_samples(self):
        statements = [
            None,
            "<IDLE>",
            " <idle>",
            "",
            "SELECT  1\x0b",
            "select 'it''s' from a2",
            "update B set x = 'open",
        ]
        keys = {
            (self.choice(SITES), self._poll(), self.randrange(8, 18))
            for _ in range(1200)
        }
        for key in sorted(keys):
            yield *key, self._any("ann", "分析", None), self.choice(statements), None

    def backup_files(self):
        invalid_dates = [
            "latest",
            "20240230",
            "2024311",
            " 20240331",
            "20240331\n",
            "２０２４０３３１",
            "",
            "+2024033",
        ]
        for _ in range(900):
            day = MIDNIGHT - timedelta(self._any(0, 0, 0, 1, *range(-2, 50)))
            path = self._any(
                None, "load.ZIP", *(f"{project}.zip" for project in PROJECTS)
            )
            folder = self._any(*[f"{day:%Y%m%d}"] * 9, self.choice(invalid_dates))
            dataset = self._any("archives", "archives", "archives", "Archives")
            yield self.choice(SITES), dataset, folder, path, self._any(
                None, 0, -1, 5, 5, 6
            ), None
