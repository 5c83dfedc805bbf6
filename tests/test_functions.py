"""Column functions on hand-made rows, including the odd cases each rule exists for."""

import math

import pytest
from pyspark.sql import functions as F

from logtally.functions import geometric_mean, ip_number, tokens, url_group, url_has_scheme, url_item
from logtally.sources.persons import with_person_fields


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


@pytest.mark.parametrize(
    "line,expected",
    [("a  b ", ["a", "", "b"]), (" a", ["", "a"]), ("", [""]), ("  ", []), ("a\tb", ["a\tb"]), ("a b c", ["a b", "c"])],
)
def test_tokens(spark, line, expected):
    assert one_column(spark, [line]).select(tokens("v")).first()[0] == expected


@pytest.mark.parametrize(
    "url,subject,teacher,wellformed",
    [
        ("http://A.example.com:80/x/y?q=1#f", "A", "y?q=1#f", True),
        ("http://a.example.com/x/", "a", "", True),
        ("http://a_b.example.com/x y", "a_b", "x y", True),
        ("http://a.example.com", "", "a.example.com", True),
        ("http://user@datasys.example.org/mirenka", "datasys", "mirenka", True),
        ("https://x.example.org/t\r", "x", "t\r", True),
        ("junk", "", "junk", False),
        ("example.org/t", "", "t", False),
        ("", "", "", False),
    ],
)
def test_url_keys(spark, url, subject, teacher, wellformed):
    row = one_column(spark, [url]).select(url_group("v"), url_item("v"), url_has_scheme("v")).first()
    assert row[1] == teacher and row[2] == wellformed
    if wellformed:
        assert row[0] == subject


@pytest.mark.parametrize(
    "ip,number",
    [
        ("115.120.36.118", 1937253494),
        ("255.255.255.255", 4294967295),
        ("1.2.3", 66051),
        ("1.2.3.256", 16909056),
        ("1.2.3.4.", 16909060),
        ("a.b", None),
        (" 1.2.3.4", None),
        ("-", None),
        ("", None),
        ("1..2", None),
        ("12345678901.1", None),
    ],
)
def test_ip_number(spark, ip, number):
    assert one_column(spark, [ip]).select(ip_number("v")).first()[0] == number


@pytest.mark.parametrize(
    "values,expected",
    [
        ([], math.nan),
        ([-5.0], -5.0),
        ([0.0, 4.0, 9.0], 0.0),
        ([-2.0, 8.0], math.nan),
        ([-2.0, -8.0], 4.0),
        ([2.0, None, 8.0], 4.0),
        ([float(i) for i in range(1, 172)], 64.204572),
        ([float(i) for i in range(1, 11)], 4.528728688116765),
        ([1.0, math.nan], math.nan),
    ],
)
def test_geometric_mean(spark, values, expected):
    got = one_column(spark, values, "double").agg(geometric_mean("v")).first()[0]
    if math.isnan(expected):
        assert math.isnan(got)
    else:
        assert got == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    "line,expected",
    [
        ("1,a,2,3.0,extra", (1, "a", 2, 3.0)),
        ('2,"b,3,4.0', (2, '"b', 3, 4.0)),
        ("3,,4,5.0", (3, "", 4, 5.0)),
        ("5,e,6,NaN", (5, "e", 6, "nan")),
        ("6,f,7,8.0,,", (6, "f", 7, 8.0)),
        ("4,d,5", None),
        ("x,e,6,7.0", None),
        ("7,g,7.5,1.0", None),
        ("8,h,9,", None),
        ("", None),
    ],
)
def test_person_fields(spark, line, expected):
    row = with_person_fields(spark.createDataFrame([(line,)], "line string")).first()
    if expected is None:
        assert row.reason is not None
        return
    assert row.reason is None
    got = (row.id, row.name, row.age, "nan" if math.isnan(row.value) else row.value)
    assert got == expected


def test_parse_fields_error_modes(spark):
    from logtally.sources.delimited import parse_fields

    # made-up lines: one good, one with a non-numeric age, one too short
    lines = spark.createDataFrame([("1|a|3",), ("2|b|x",), ("3",)], "value string")
    schema = "id BIGINT, age INT"
    positions = [0, 2]
    dropped = parse_fields(lines, "value", schema, "|", positions, on_error="drop").collect()
    assert [(r.id, r.age) for r in dropped] == [(1, 3)]
    nulled = sorted(parse_fields(lines, "value", schema, "|", positions, on_error="null").collect(), key=lambda r: r.value)
    assert [(r.id, r.age) for r in nulled] == [(1, 3), (None, None), (None, None)]
    flagged = {r.value: r.reason for r in parse_fields(lines, "value", schema, "|", positions, on_error="flag").collect()}
    assert flagged["1|a|3"] is None and "age" in flagged["2|b|x"] and "fewer" in flagged["3"]
    with pytest.raises(Exception, match="malformed line"):
        parse_fields(lines, "value", schema, "|", positions, on_error="fail").collect()


def test_partition_tags_follow_slices(spark):
    from logtally.operators.layout import partition_profile, with_partition_id

    numbers = spark.range(1, 10, 1, 2)
    tags = sorted(r.tag for r in with_partition_id(numbers, "id").collect())
    assert tags[:4] == ["part:0,ele:1", "part:0,ele:2", "part:0,ele:3", "part:0,ele:4"]
    assert sorted((r.part, r.cnt) for r in partition_profile(numbers).collect()) == [(0, 4), (1, 5)]


def test_replicate_and_colocate(spark):
    from logtally.operators.layout import colocate_by, replicate

    rows = spark.createDataFrame([("x",), ("y",), ("x",)], "k string")
    copies = replicate(rows, 4)
    assert copies.count() == 12 and sorted({r.copy_id for r in copies.collect()}) == [0, 1, 2, 3]
    placed = colocate_by(rows, "k", partitions=3)
    from pyspark.sql import functions as F

    tagged = placed.withColumn("part", F.spark_partition_id()).collect()
    parts = {}
    for row in tagged:
        parts.setdefault(row.k, set()).add(row.part)
    assert all(len(p) == 1 for p in parts.values())


def test_read_delimited_from_text_files(spark, scratch):
    import os

    from logtally.sources.delimited import read_delimited

    folder = os.path.join(scratch, "people")
    # made-up person lines: two good ones, one with a non-numeric id
    spark.createDataFrame([("1,a,30,99.5",), ("2,b,28,NaN,extra",), ("x,c,1,1.0",)], "value string").coalesce(1).write.text(folder)
    rows = read_delimited(spark, folder, "id BIGINT, name STRING, age INT, value DOUBLE", on_error="drop").collect()
    assert sorted((r.id, r.name, r.age) for r in rows) == [(1, "a", 30), (2, "b", 28)]
    assert rows[0].asDict().keys() == {"id", "name", "age", "value"}


def test_text_lines_round_trip_with_crlf(spark, scratch):
    import os

    from logtally.sources.text import read_lines, write_lines

    folder = os.path.join(scratch, "lines")
    rows = spark.createDataFrame([("a b",), ("",), ("ünï",)], "value string")
    write_lines(rows, "value", folder, line_sep="\r\n")
    back = read_lines(spark, folder, line_sep="\r\n")
    assert sorted(r.value for r in back.collect()) == ["", "a b", "ünï"]


def test_top_and_bottom_differ_on_a_five_item_group(spark):
    from logtally.operators.ranking import bottom_n_per_group, top_k, top_n_per_group

    counts = spark.createDataFrame(
        [("g", "a", 5), ("g", "b", 4), ("g", "c", 3), ("g", "d", 3), ("g", "e", 1)], "g string, item string, cnt bigint"
    )
    top = [r.item for r in top_n_per_group(counts, ["g"], "cnt", ["item"], 3).orderBy("rn").collect()]
    bottom = [r.item for r in bottom_n_per_group(counts, ["g"], "cnt", ["item"], 3).orderBy("rn").collect()]
    assert top == ["a", "b", "c"]
    assert bottom == ["e", "c", "d"]
    assert [r.item for r in top_k(counts, "cnt", ["item"], 3).collect()] == ["a", "b", "c"]


def test_tuple_lines_are_not_escaped(spark, scratch):
    import os

    from logtally.sources.text import write_tuples

    folder = os.path.join(scratch, "tuples")
    write_tuples(spark.createDataFrame([("a,b", 2), ("", 1)], "word string, cnt bigint"), folder)
    assert sorted(r.value for r in spark.read.text(folder).collect()) == ["(,1)", "(a,b,2)"]
    with pytest.raises(Exception):
        write_tuples(spark.createDataFrame([("x", 1)], "word string, cnt bigint"), folder)


def reference_fold(fragments):
    """(acc << 8) | fragment from 0, in 64-bit two's complement."""
    acc = 0
    for value in fragments:
        acc = ((acc << 8) | value) & (2**64 - 1)
    return acc - 2**64 if acc >= 2**63 else acc


def test_fold_equals_a_left_fold_for_any_fragment_count(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    cases = []

    @settings(max_examples=60, deadline=None)
    @given(st.lists(st.integers(0, 9_999_999_999), min_size=1, max_size=12), st.integers(0, 2))
    def collect(fragments, trailing_dots):
        cases.append((".".join(str(f) for f in fragments) + "." * trailing_dots, reference_fold(fragments)))

    collect()
    frame = spark.createDataFrame([(text,) for text, _ in cases], "v string")
    got = [row[0] for row in frame.select(ip_number("v")).collect()]
    assert got == [want for _, want in cases]


def reference_tokens(line):
    """Empty line: one empty token; only spaces: none; else strip trailing spaces, split on each."""
    if line == "":
        return [""]
    stripped = line.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


def test_tokens_match_the_rule_on_generated_lines(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    lines = []

    @settings(max_examples=80, deadline=None)
    @given(st.text(alphabet=[" ", "a", "B", ",", "\t", " ", "　", "é"], max_size=12))
    def collect(line):
        lines.append(line)

    collect()
    frame = spark.createDataFrame([(line,) for line in lines], "v string")
    got = [row[0] for row in frame.select(tokens("v")).collect()]
    assert got == [reference_tokens(line) for line in lines]


def test_spread_only_touches_under_partitioned_input(spark):
    from logtally.operators.layout import spread

    wide = spark.range(0, 100, 1, 8)
    assert spread(wide, 4) is wide
    narrow = spark.range(0, 100, 1, 1)
    spread_out = spread(narrow, 4)
    assert spread_out.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in spread_out.collect()) == list(range(100))


def test_thirteen_digit_event_times_are_kept(spark):
    from logtally.sources.access_log import epoch_seconds_to_timestamp

    texts = spark.createDataFrame([("1772323200",), ("1772323200000",), ("99999999999999",), ("12x",)], "t string")
    found = texts.select(F.unix_seconds(epoch_seconds_to_timestamp(F.col("t")))).collect()
    assert [r[0] for r in found] == [1772323200, 1772323200000, None, None]
