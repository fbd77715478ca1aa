import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct, transform

from storekeep.functions import (
    cells,
    html,
    json_text,
    layers,
    numbers,
    statements,
    text,
    times,
)
from tests.build import evaluate_expression, make_df


def test_strip_removes_unicode_whitespace_but_keeps_zero_width_space(spark):
    zero_width = "\N{ZERO WIDTH SPACE}a"
    expected = {
        "\N{IDEOGRAPHIC SPACE}\xa0 a b\t\r\n": "a b",
        zero_width: zero_width,
        " ": "",
        None: None,
    }
    assert evaluate_expression(spark, text.strip, expected) == expected


def test_render_template_preserves_braces_and_percent_signs_in_values(spark):
    expected = {"{v} %s": "{<{v} %s>}", None: "{<>}"}
    assert (
        evaluate_expression(
            spark, lambda value: text.render_template("{{<{v}>}}", v=value), expected
        )
        == expected
    )
    with pytest.raises(ValueError, match="other"):
        text.render_template("{other}", v="value")


def test_whole_number_rejects_malformed_and_overflowing_values(spark):
    expected = {"-1": -1, "007": 7, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(
        [str(2**63), "", " 7", "7\n", "+7", "7.0"]
    )
    assert evaluate_expression(spark, numbers.whole_number, expected) == expected


def test_ratio_rounds_half_away_from_zero_across_bigint_range(spark):
    max_bigint = 2**63 - 1
    expected = {
        (3, 160): Decimal("0.0188"),
        (-3, 160): Decimal("-0.0188"),
        (5, 0): 0,
        (None, 0): 0,
        (None, 5): None,
        (max_bigint, 1): max_bigint,
        (-max_bigint - 1, -1): max_bigint + 1,
        (4 * 10**14, 8 * 10**18 + 1): 0,
        (4 * 10**14, 8 * 10**18): Decimal("0.0001"),
    }
    result_df = make_df(spark, "a bigint, b bigint", expected).withColumn(
        "r", numbers.ratio(col("a"), col("b"))
    )
    assert {(a, b): r for a, b, r in result_df.collect()} == expected


def test_timestamp_formatting_ignores_session_timezone(spark):
    dst_gap_ms = 1_710_037_800_999
    expected = {
        dst_gap_ms: "2024-03-10 02:30:00",
        -1: "1969-12-31 23:59:59",
        2**63 - 1: None,
        None: None,
    }
    assert evaluate_expression(spark, times.readable, expected, "bigint") == expected
    assert evaluate_expression(spark, times.readable_end, [-1], "bigint") == {-1: "-1"}


def test_date_conversion_uses_given_timezone(spark):
    midnight = times.midnight_ms(date(2024, 3, 31), "Asia/Shanghai")
    expected = {midnight - 1: date(2024, 3, 30), midnight: date(2024, 3, 31)}
    assert midnight == times.midnight_ms(date(2024, 3, 31)) - 8 * times.HOUR_MS
    assert (
        evaluate_expression(
            spark,
            lambda ms: times.epoch_ms_to_date(ms, "Asia/Shanghai"),
            expected,
            "bigint",
        )
        == expected
    )


def test_date_and_timestamp_parsing_is_strict(spark):
    dates = {"20240229": date(2024, 2, 29)} | dict.fromkeys(
        ["20230229", "2024311", "20240301\n", "00000101", "latest"]
    )
    assert evaluate_expression(spark, times.parse_day_key, dates) == dates
    invalid_timestamps = [
        "2024-03-10",
        "2024-03-10T02:30:00",
        "2024-02-30 00:00:00",
        "2024-03-10 23:59:60",
    ]
    timestamps = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)} | dict.fromkeys(
        invalid_timestamps
    )
    assert evaluate_expression(spark, times.parse_moment, timestamps) == timestamps


def test_table_layer_matches_case_sensitive_prefix(spark):
    expected = {
        "dim_a": ("dim", 3),
        "dmz": ("dm", 5),
        "apple": ("app", 6),
        "tmp": ("tmp", 7),
        "ODS_a": ("tmp", 8),
    }
    assert (
        evaluate_expression(
            spark,
            lambda name: struct(layers.table_layer(name), layers.layer_rank(name)),
            expected,
        )
        == expected
    )


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    # The malformed payloads are synthetic test data.
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += ['{"a": 1,}', '{"a": "x\ty"}', '{"a": 01}', '{"a": [1}']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate_expression(spark, json_text.is_json_object, expected) == expected


def test_json_list_preserves_element_positions_on_type_mismatch(spark):
    expected = {
        '{"l": [{"n": 1}, 5, null, {"n": "x"}, {"n": 2}]}': [1, None, None, None, 2],
        '{"l": 3}': None,
    }
    assert (
        evaluate_expression(
            spark,
            lambda body: json_text.json_list(body, "l", "struct<n: int>")["n"],
            expected,
        )
        == expected
    )


def test_chat_payload_round_trips_special_characters(spark):
    message = 'a "b" \\ \n\x00 日'
    assert json.loads(
        evaluate_expression(spark, json_text.chat_payload, [message])[message]
    ) == {
        "msgtype": "text",
        "text": {"content": message},
        "at": {"atMobiles": [], "isAtAll": False},
    }


def test_plain_text_decodes_entities_once_after_stripping_tags(spark):
    expected = {
        " a <B>b</B>\n&nbsp;c ": "a b c",
        "&lt;b&gt; &amp;lt; &#x1F4E6; &#8470; &apos; &eacute; &nope; AT&T": "<b> &lt; \N{PACKAGE} № ' é &nope; AT&T",
        "a&lowbar;b &AMP; &#xD800; &#99999999999; &": "a_b & &#xD800; &#99999999999; &",
        '<a title="x > y">1 < 2</a>': "1 < 2",
        None: "",
    }
    assert evaluate_expression(spark, html.plain_text, expected) == expected


def test_extracts_table_cells_from_malformed_html(spark):
    # The malformed pages are synthetic test data.
    expected = {
        "<TR class=a><td>1<TD>2</td><th>3</th></TR >": [["1", "2"]],
        "<!-- <tr><td>no</td></tr> --><script>'<tr><td>no</td></tr>'</script><track><tr><td>1</td></tr>": [
            ["1"]
        ],
        "<tr><td>1</td></tr><!-- <tr><td>no</td></tr>": [["1"]],
        "<tr><td>1</td></tr><tr><td>cut off</td>": [["1"], []],
        "<tr><td>"
        + "x<b>" * 50_000
        + "</td></tr>"
        + "<tr>" * 50_000: [["x<b>" * 50_000], []],
    }
    assert (
        evaluate_expression(
            spark,
            lambda page: transform(html.extract_table_rows(page), html.row_cells),
            expected,
        )
        == expected
    )


def test_extract_paragraphs_matches_only_the_id_attribute(spark):
    page = """<P class='a' ID='d-1'>1</P><p id=d>2</p><p data-id="d">no</p><p title=' id="d"'>no</p>
              <pre id="d">no</pre><p id="D">no</p>"""
    assert evaluate_expression(
        spark, lambda markup: html.extract_paragraphs(markup, "d"), [page]
    ) == {page: ["1", "2"]}


def test_cell_table_name_parses_text_or_hyperlink_formula(spark):
    expected = {
        " Orders\xa0": "Orders",
        """=hyperLINK("#'ods_1a2b3c4d'!A1", "ODS_Orders")""": "ods_orders",
        "Hyperlink lost": None,
        " ": None,
    }
    assert evaluate_expression(spark, cells.cell_table_name, expected) == expected


def test_extracts_table_references_from_sql(spark):
    expected = {
        'select * from a x, s.b as y join "C c" on x.i = y.i': {
            "read p.a",
            "read s.b",
            "read p.C c",
        },
        "INSERT INTO t2 SELECT * FROM (select 1 from 表1) q": {
            "write p.t2",
            "read p.表1",
        },
        "delete from only a using b where n in (1, 2)": {"write p.a", "read p.b"},
        "update a set x = 'from b', y = 2 -- from c": {"write p.a"},
        "select extract(year from d) /* join z */ from a where x is distinct from y for update nowait": {
            "read p.a"
        },
        "TRUNCATE  TABLE a, b": {"write p.a", "write p.b"},
        "vacuum full analyze a; drop table if exists db.s.b": {
            "maintenance p.a",
            "maintenance s.b",
        },
        "copy a to '/x'": {"read p.a"},
        "select * from (select 1) q, c": {"read p.c"},
        "select * from a join b on a.x=b.x, c where x in (y, z) order by u, v": {
            "read p.a",
            "read p.b",
            "read p.c",
        },
        "select * into c from a": {"write p.c", "read p.a"},
        "lock c in access exclusive mode": {"maintenance p.c"},
        "create index i on c(x)": {"maintenance p.c"},
        "select E'it\\'s' from c": {"read p.c"},
        "select * from (a join b using (x, y)) join c on true": {
            "read p.a",
            "read p.b",
            "read p.c",
        },
        "with orders as (select * from a), t(x) as (table z) select * from orders, t": {
            "read p.a",
            "read p.z",
        },
        "with orders as (select * from orders) select * from orders, s.orders": {
            "read p.orders",
            "read s.orders",
        },
        "with recursive r as (select 1 union select n from r) select * from r, f(1, x) g": set(),
        "copy (select x from a) to stdout; copy b (x) from stdin": {
            "read p.a",
            "write p.b",
        },
        "select x from a where y in (select y from b where (z": {
            "read p.a",
            "read p.b",
        },
        "create temp table c as select * from a": {"maintenance p.c", "read p.a"},
        "refresh materialized view concurrently c": {"maintenance p.c"},
        "create or replace view v as table c": {"maintenance p.v", "read p.c"},
        " TABLE c union all table d": {"read p.c", "read p.d"},
        "merge into a using b on a.x = b.x when matched then update set y = b.y": {
            "write p.a",
            "read p.b",
        },
        "vacuum full": set(),
        "commit": set(),
    }
    actual = evaluate_expression(
        spark,
        lambda sql: statements.extract_table_references(
            statements.sanitize_statement(sql), "p"
        ),
        expected,
    )
    assert {
        sql: {"{} {}.{}".format(*table) for table in tables}
        for sql, tables in actual.items()
    } == expected
