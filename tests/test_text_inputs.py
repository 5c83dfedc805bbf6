"""Jobs over plain text files, with rows and results worked out by hand. All lines are made up for the tests."""

import pytest

from logtally.plans import access, courses, logs, members, persons, words

VIEWS = {
    ("bigdata", "laozhao"): 15,
    ("bigdata", "laoduan"): 6,
    ("bigdata", "laozhang"): 2,
    ("javaee", "laoyang"): 9,
    ("javaee", "xiaoxu"): 6,
    ("php", "laoli"): 3,
    ("php", "laoliu"): 1,
}


@pytest.fixture
def text(tmp_path):
    """Writes lines to a text file in a folder of its own and returns its path as a job input."""

    def write(name: str, lines: list[str]) -> str:
        folder = tmp_path / name
        folder.mkdir()
        (folder / f"{name}.txt").write_text("\n".join(lines), encoding="utf-8")
        return f"text:{folder}"

    return write


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_course_rankings(spark, text, scratch):
    log = text("log", [f"http://{s}.example.com/{t}" for (s, t), n in VIEWS.items() for _ in range(n)])
    ranked = {(s, t): rn for s, t, _, rn in rows(courses.top_teachers_per_subject(spark, log=log))}
    assert ranked == {pair: [1, 2, 3, 1, 2, 1, 2][i] for i, pair in enumerate(VIEWS)}
    ranked = {(s, t): rn for s, t, _, rn in rows(courses.bottom_teachers_per_subject(spark, log=log))}
    assert ranked == {pair: [3, 2, 1, 2, 1, 2, 1][i] for i, pair in enumerate(VIEWS)}
    popular = [teacher for teacher, _ in rows(courses.teacher_popularity(spark, log=log))]
    assert popular == ["laozhao", "laoyang", "laoduan", "xiaoxu", "laoli", "laozhang", "laoliu"]
    for _ in range(2):  # the second call reads the stored counts
        top = courses.top_teachers_in_subject(spark, log=log, subject="bigdata", store=f"{scratch}/store")
        assert rows(top) == [("bigdata", "laozhao", 15), ("bigdata", "laoduan", 6), ("bigdata", "laozhang", 2)]


@pytest.fixture
def rules(text):
    bounds = [(10, 19, "A"), (20, 20, "B"), (65530, 65540, "C"), (70000, 70001, "未知")]
    return text("rules", [f"-|-|{lo}|{hi}|x|x|{province}|x" for lo, hi, province in bounds])


@pytest.fixture
def requests(text):
    """Requests of 9, 10, 19, 20, 21, 65535, 65536, 65541 and 70000 as addresses, and two malformed ones."""
    hosts = ["0.9", "0.10", "0.19", "0.20", "0.21", "255.255", "1.0.0", "1.0.5", "1.17.112"]
    addresses = ["0.0." + h if h.count(".") == 1 else "0." + h for h in hosts]
    lines = [f"{1_772_359_200 + 1800 * i}|{a}|h|http://s.example.com/t|200|1|agent" for i, a in enumerate(addresses)]
    return text("requests", [*lines, "no fields", "1772359200|a.b|h"])


def test_provinces(spark, rules, requests):
    inputs = {"rules": rules, "log": requests}
    expected = {"A": 2, "B": 1, "C": 2, "未知": 4}
    assert dict(rows(access.hits_by_province(spark, **inputs))) == expected
    assert dict(rows(access.hits_by_province_ranked(spark, **inputs))) == expected
    assert dict(rows(access.distinct_clients_by_province(spark, **inputs))) == expected
    assert dict(rows(access.approx_distinct_clients_by_province(spark, **inputs))) == expected
    assert dict(rows(access.matched_hits_by_province(spark, **inputs))) == expected | {"未知": 1}
    assert rows(access.top_provinces(spark, **inputs)) == [("A", 2), ("C", 2), ("B", 1)]
    assert sorted(rows(access.unmatched_client_addresses(spark, **inputs))) == [(9, 1), (21, 1), (65541, 1)]
    hours = {(r.window_start.hour, r.province): r.counts for r in access.hourly_hits_by_province(spark, **inputs).collect()}
    assert hours == {(10, "未知"): 1, (10, "A"): 1, (11, "A"): 1, (11, "B"): 1, (12, "未知"): 1, (12, "C"): 1, (13, "C"): 1, (13, "未知"): 1, (14, "未知"): 1}


def test_lines_of_a_text_log_are_deliveries_of_their_own(spark, requests):
    assert logs.deduplicated_access_log(spark, log=requests).count() == 11
    assert access.redelivered_records(spark, log=requests).count() == 0


def test_person_reports(spark, text):
    people = text("people", ["1,laoduan,30,99", "2,laozhao,28,88", "3,laohu,31,99", "4,laowu,27,97", "5,xiaofang,26,100", "x"])

    def names(job):
        return [r.name for r in job(spark, persons=people).collect()]

    assert names(persons.sort_persons_value_desc_age_asc) == ["xiaofang", "laoduan", "laohu", "laowu", "laozhao"]
    assert names(persons.sort_persons_value_asc_age_asc) == ["laozhao", "laowu", "laoduan", "laohu", "xiaofang"]
    assert names(persons.ranked_person_report) == ["xiaofang", "laohu", "laoduan", "laowu", "laozhao"]


def test_words_per_file(spark, text):
    lines = text("notes", ["a b a", "", "b a"])
    assert rows(words.word_count(spark, lines=lines)) == [("a", 3), ("b", 2), ("", 1)]
    assert {r.file_name for r in words.word_count_per_file(spark, lines=lines).collect()} == {"notes.txt"}


def test_tables_of_several_columns_are_refused(spark, text):
    with pytest.raises(ValueError, match="plain text"):
        members.users_with_country_names(spark, members=text("m", ["1"]), countries=text("c", ["1"])).count()
